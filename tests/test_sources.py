"""Readers: exact line numbers across splits and codecs, and the token and
key,value rules against a plain-Python statement of them."""

from __future__ import annotations

import bz2
import gzip
import re
import tempfile
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.functions.text import split_tokens
from evenkeel.sources.kv import kv_scan, kv_scan_strict, read_pairs


def _lines(n: int, tag: str) -> list[str]:
    # Made-up lines of varied length, with empty, padded and carriage-return lines.
    out = []
    for i in range(n):
        if i % 97 == 0:
            out.append("")
        elif i % 89 == 0:
            out.append("   ")
        elif i % 83 == 0:
            out.append(f"{tag} line {i}\r")
        else:
            out.append(f"{tag} line {i} " + "w" * (i % 37))
    return out


def java_split(line: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def kv_rule(line: str):
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    key = None
    if fields and re.fullmatch(r"[+-]?[0-9]+", fields[0]):
        v = int(fields[0])
        if -(2**63) <= v < 2**63:
            key = v
    if key is None:
        return None, "bad_key"
    if len(fields) < 2:
        return None, "missing_value"
    return (key, fields[1]), None


TEXT = st.text(alphabet=st.sampled_from(list("ab ,+-09\t\r é")), max_size=14)


@settings(max_examples=30, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_tokens_follow_java_split(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["t"] for r in df.select("i", split_tokens("line").alias("t")).collect()}
    assert all(got[i] == java_split(s) for i, s in enumerate(lines))


KV_TEXT = st.text(alphabet=st.sampled_from(list("1290+-, ax\r\"")), max_size=12) | st.sampled_from(
    ["9223372036854775807,a", "9223372036854775808,a", "-9223372036854775808,b", "00012,c"]
)


@settings(max_examples=30, deadline=None)
@given(st.lists(KV_TEXT, min_size=1, max_size=40))
def test_kv_scan_follows_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    good, bad = kv_scan(df)
    g = {r["i"]: (r["key"], r["value"]) for r in good.collect()}
    b = {r["i"]: r["reason"] for r in bad.collect()}
    for i, s in enumerate(lines):
        rec, reason = kv_rule(s)
        assert g.get(i) == rec and b.get(i) == reason, (s, g.get(i), b.get(i))
    strict, _ = kv_scan_strict(df)
    two = {r["i"] for r in strict.collect()}
    assert two == {i for i, s in enumerate(lines) if len(java_split_commas(s)) == 2}


def java_split_commas(line: str) -> list[str]:
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    return fields


def test_read_pairs_from_files(spark):
    folder = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # Made-up key,value lines, two of them bad.
    (folder / "a.csv").write_text("1,x\n2,y,z\nk,v\n3,\n")
    (folder / "b.csv.gz").write_bytes(gzip.compress(b"-4,w\n+5,q\n"))
    records, rejects = read_pairs(spark, str(folder))
    got = sorted((Path(r["file_path"]).name, r["line_no"], r["key"], r["value"]) for r in records.collect())
    assert got == [("a.csv", 1, 1, "x"), ("a.csv", 2, 2, "y"), ("b.csv.gz", 1, -4, "w"), ("b.csv.gz", 2, 5, "q")]
    assert sorted((r["line_no"], r["reason"]) for r in rejects.collect()) == [(3, "bad_key"), (4, "missing_value")]
    strict, _ = read_pairs(spark, str(folder), key_type="string")
    assert sorted(r["key"] for r in strict.collect()) == ["+5", "-4", "1", "k"]
