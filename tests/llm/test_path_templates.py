"""Templates of paths that vary far down the tree."""

from __future__ import annotations

from pyspark.sql import functions as F

from evenkeel.llm.path_templates import judge_urls, path_templates


def test_segments_vary_on_every_level(spark):
    # Made-up urls: eight levels, where only the seventh differs from page to page.
    words = ["".join(chr(97 + (i // 26**k) % 26) for k in range(3)) for i in range(400)]
    urls = spark.createDataFrame([("h.org", ["a", "b", "c", "d", "e", "f", w, "end"], None) for w in words], "host string, shape array<string>, blocked boolean")
    assert [r[0] for r in path_templates(urls).select("template").distinct().collect()] == ["/a/b/c/d/e/f/*/end"]


def test_tables_without_paths(spark):
    pages = spark.createDataFrame([(1, None), (2, "https://h.org"), (3, "no address")], "page_id long, url string")
    judged = judge_urls(pages, ["org/"], ["com/"]).select("page_id", "host", F.col("path"), "verdict").collect()
    assert sorted(map(tuple, judged)) == [(1, "", "", "allow"), (2, "h.org", "", "allow"), (3, "", "", "allow")]
    assert judge_urls(pages.limit(0), ["org/"], ["com/"]).collect() == []
