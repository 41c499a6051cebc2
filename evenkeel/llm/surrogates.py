"""Personal data replaced by surrogates of the same kind and format.

Each kind of entity has a keyed permutation over all strings of its format:
letters stay letters of their script and case, digits stay digits, check
digits stay right.  One entity thus has one surrogate everywhere, and no two
entities of a kind and format share one, without any table of entities.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.llm.text import utf8

#: Characters that stand for one another, in lower case: vowels and consonants by script, accents, digits.
_ALPHABETS = [
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâãäåæèéêëìíîïòóôõöøœùúûü",
    "çñýÿ",
    "аеиоуыэюя",
    "бвгджзйклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
]
_HEX = "0123456789abcdef"
_PLACES = {c: (alphabet, i) for alphabet in _ALPHABETS for i, c in enumerate(alphabet)}
_HEX_PLACES = {c: (_HEX, i) for i, c in enumerate(_HEX)}

#: Forms of address that come before a name.
_TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Fräulein Monsieur Madame Mademoiselle Mme Mlle "
    "Señor Señora Señorita Sr Sra Srta Signor Signora господин госпожа Κύριος Κυρία"
)
#: Words by which writers give their own name.
_INTRODUCTIONS = "[Mm]y name is|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]e llamo|[Mm]i nombre es|[Mm]i chiamo|[Мм]еня зовут"
_NAME = r"[^\W\d_]\w*(?:['’-]\w+)*"
_ENTITY = re.compile(
    r"""(?P<account>(?<!\w)[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?(?!\w))
    |(?P<apikey>(?<!\w)(?:(?:AKIA|ASIA)[0-9A-Z]{16}|[a-z]{2}_(?:live|test)_[0-9A-Za-z]{10,}|gh[a-z]_[0-9A-Za-z]{36,}|xox[a-z]-[\w-]{10,}|AIza[\w-]{35})(?!\w))
    |(?P<ipv6>(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:]))
    |(?P<email>(?<![\w.%+-])[\w.%+-]++@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,})
    |(?P<secret>(?<=[=:\s"'])(?=[0-9a-fA-F]*\d)(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?!\w))
    |(?P<ip>(?<![\w.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)){3}(?![\w]|\.\d))
    |(?P<phone>(?<!\w)(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}|\(\d{2,4}\)[ ]?\d{3,4}[ .-]?\d{3,4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\w))
    |(?P<card>(?<![\w.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3})?|\d{4}[ -]\d{6}[ -]\d{5})(?!\w))
    |(?P<idnumber>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))""",
    re.VERBOSE,
)
#: The part of a service's key that names the service.
_ISSUER = re.compile(r"AKIA|ASIA|[a-z]{2}_(?:live|test)_|gh[a-z]_|xox[a-z]-|AIza")
_CREDENTIAL_NAME = re.compile(r"(?i)(?<![^\W_])(?:token|secret|password|passwd|pwd|api[_-]?key)[\"']?\s?\Z")
_CREDENTIAL = re.compile(r"[=:]\s?[\"']?([^\s\"']{6,})")
_WORD_END = re.compile(r"(?!\w)")
_MARK = re.compile(r"[\d@]")
_SPACE = re.compile(r"\s")
_TITLED = re.compile(rf"\b(?:{'|'.join(_TITLES.split())}|{_INTRODUCTIONS})\.?\s+((?:{_NAME})(?:[ ](?=[^\W\d_a-z])(?:{_NAME})){{0,2}})")


class Surrogates:
    """Surrogates under one secret key."""

    def __init__(self, key: str) -> None:
        self.key = hashlib.sha256(key.encode()).digest()

    def _mixed(self, values: list[int], sizes: list[int], kind: str, sign: int) -> list[int]:
        """A keyed permutation of all lists with values below ``sizes``; ``sign`` -1 undoes it.

        In turn each half is shifted by amounts that depend on the other
        half alone, so every step can be undone and no two lists meet.
        """
        values, middle = list(values), len(values) // 2
        low, high, widths = range(middle), range(middle, len(values)), bytes(n % 251 for n in sizes)
        for step in range(6)[::sign]:
            fixed, moving = (low, high) if step % 2 else (high, low)
            seed = b"%b%d|%b|%b" % (self.key, step, kind.encode(), bytes(values[i] for i in fixed))
            shifts = hashlib.shake_128(seed + widths).digest(2 * len(moving))
            for k, i in enumerate(moving):
                values[i] = (values[i] + sign * int.from_bytes(shifts[2 * k : 2 * k + 2])) % sizes[i]
        return values

    def _moved(self, values: list[int], sizes: list[int], kind: str) -> list[int]:
        """A keyed permutation that leaves no list as it is.

        The list is mixed, its last value is moved on by less than a full
        turn, and the mixing is undone: only equal lists could end up equal.
        """
        if not values:
            return []
        mixed = self._mixed(values, sizes, kind, 1)
        step = hashlib.shake_128(b"%b|%b|%d" % (self.key, kind.encode(), len(values))).digest(4)
        mixed[-1] = (mixed[-1] + 1 + int.from_bytes(step) % (sizes[-1] - 1)) % sizes[-1]
        return self._mixed(mixed, sizes, kind, -1)

    def like(self, text: str, kind: str, places: dict = _PLACES) -> str:
        """``text`` with every letter and digit replaced by one of its kind; case is kept."""
        at = [i for i, c in enumerate(text) if c.lower() in places]
        held = [places[text[i].lower()] for i in at]
        moved = self._moved([i for _, i in held], [len(a) for a, _ in held], kind)
        out = list(text)
        for i, (alphabet, _), new in zip(at, held, moved, strict=True):
            out[i] = alphabet[new].upper() if text[i].isupper() else alphabet[new]
        return "".join(out)

    def email(self, text: str) -> str:
        """Names and hosts are replaced apart, so that one host stays one host."""
        name, _, host = text.rpartition("@")
        *labels, top = host.split(".")
        # example.com and its like belong to nobody.
        own = labels if labels[-1].lower() != "example" else []
        return f"{self.like(name, 'mailbox')}@{'.'.join([self.like(x, 'host') for x in own] or labels)}.{top}"

    def ip(self, text: str) -> str:
        """Each number keeps its count of digits."""
        parts = text.split(".")
        low = [(0, 10, 100)[len(p) - 1] for p in parts]
        sizes = [(10, 90, 156)[len(p) - 1] for p in parts]
        moved = self._moved([int(p) - a for p, a in zip(parts, low, strict=True)], sizes, "ip")
        return ".".join(str(a + m) for a, m in zip(low, moved, strict=True))

    def ipv6(self, text: str) -> str:
        return self.like(text, "ipv6", _HEX_PLACES)

    def account(self, text: str) -> str:
        """An international bank account: the country stays, and the check digits are right."""
        rest = self.like(text[4:], "account" + text[:2])
        return f"{text[:2]}{98 - _account_remainder(text[:2] + '00' + rest):02d}{rest}"

    def apikey(self, text: str) -> str:
        """What names the service stays."""
        issuer = _ISSUER.match(text)[0]
        return issuer + self.like(text[len(issuer) :], "apikey" + issuer)

    def card(self, text: str) -> str:
        """The issuer's first digit stays, and a right check digit stays right."""
        digits = [int(c) for c in text if c.isdigit()]
        moved = digits[:1] + self._moved(digits[1:-1], [10] * (len(digits) - 2), f"card{digits[0]}")
        check = (digits[-1] - _check_digit(digits[:-1]) + _check_digit(moved)) % 10
        new = iter([*moved, check])
        return "".join(str(next(new)) if c.isdigit() else c for c in text)

    def phone(self, text: str) -> str:
        """The country code stays."""
        code = re.match(r"\+\d{1,3}(?=[ .(-])|\+\d", text)
        head = code[0] if code else ""
        return head + self.like(text[len(head) :], "phone" + head)

    def secret(self, text: str) -> str:
        is_hex = all(c in _HEX_PLACES for c in text.lower())
        return self.like(text, "secret", _HEX_PLACES if is_hex else _PLACES)

    def name(self, word: str) -> str:
        """The last letter stays: in many languages it tells the gender."""
        return self.like(word[:-1], "name" + word[-1].lower()) + word[-1]

    def idnumber(self, text: str) -> str:
        return self.like(text, "idnumber")

    def replaced(self, text: str) -> tuple[str, list[tuple[str, str, str]]]:
        """The text with surrogates, and its entities as (kind, original, surrogate)."""
        found: list[tuple[int, int, str]] = []
        for start, end in _marked_stretches(text):
            while m := _ENTITY.search(text, start, end):
                right = _is_right(m.lastgroup, m[0])
                found += [(m.start(), m.end(), m.lastgroup)] if right else []
                # What only looks like an account or address may still hold another entity.
                start = m.end() if right else _WORD_END.search(text, m.start() + 1).start()
        for m in _CREDENTIAL.finditer(text):
            if _CREDENTIAL_NAME.search(text, max(0, m.start() - 12), m.start()):
                found.append((*m.span(1), "secret"))
        # A name given once with a title is replaced wherever it occurs in the text.
        names = {w for m in _TITLED.finditer(text) for w in m[1].split() if len(w) > 1 and w[0].isupper()}
        if names:
            any_name = re.compile(rf"\b(?:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})\b")
            found += [(*m.span(), "name") for m in any_name.finditer(text)]
        out, done, entities = [], 0, []
        for start, end, kind in sorted(found, key=lambda x: (x[0], -x[1])):
            if start < done:
                continue
            new = getattr(self, kind)(text[start:end])
            out += [text[done:start], new]
            entities.append((kind, text[start:end], new))
            done = end
        return "".join([*out, text[done:]]), entities


def _marked_stretches(text: str) -> list[tuple[int, int]]:
    """Runs of neighbouring words that all hold a digit or ``@``: nothing else can be an entity."""
    out: list[tuple[int, int]] = []
    at = 0
    while mark := _MARK.search(text, at):
        low = out[-1][1] if out else 0
        start = 1 + max(text.rfind(c, low, mark.start()) for c in " \n\t\r")
        start = max(start, low)
        space = _SPACE.search(text, mark.end())
        at = space.start() if space else len(text)
        if out and start <= low + 1:
            out[-1] = (out[-1][0], at)
        else:
            out.append((start, at))
    return out


def _account_remainder(account: str) -> int:
    """A bank account number, country last and letters as 10 to 35, modulo 97."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def _is_right(kind: str, text: str) -> bool:
    """Whether check digits or syntax bear out kinds that other text may resemble."""
    if kind == "account":
        return _account_remainder(text) == 1
    if kind == "ipv6":
        try:
            ipaddress.IPv6Address(text)
        except ValueError:
            return False
    return True


def _check_digit(digits: list[int]) -> int:
    """The last digit that makes a card number right (Luhn)."""
    doubled = [d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
    return -sum(doubled) % 10


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_entities`` of each text.

    Found are e-mail and IP addresses, telephone, card, bank account and
    identity numbers, credentials, and names after a form of address or "my
    name is".  No surrogate equals what it replaces.  The same ``key`` gives
    the same surrogates in every table.  Null stays null with 0 entities;
    other columns stay as they are, except one named ``n_entities``.
    """

    @F.arrow_udf("text string, n long")
    def replace(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        surrogates = Surrogates(key)
        for texts in batches:
            done = [surrogates.replaced(t.decode()) for t in utf8(texts)]
            held = pa.array([t if ok else None for (t, _), ok in zip(done, texts.is_valid().to_pylist(), strict=True)], pa.string())
            yield pa.StructArray.from_arrays([held, pa.array([len(e) for _, e in done], pa.int64())], ["text", "n"])

    replaced = docs.withColumn("__new", replace(F.col("text")))
    return replaced.withColumns({"text": F.col("__new.text"), "n_entities": F.col("__new.n")}).drop("__new")


def shared_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """The collision check: ``kind`` and ``surrogate`` of surrogates that stand for several originals.

    Empty unless entities differ in case only.  Entities are reduced to
    distinct pairs before the shuffle; originals travel as hashes.
    """

    @F.arrow_udf("array<struct<kind: string, original: string, surrogate: string>>")
    def entities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        surrogates = Surrogates(key)
        names = ("kind", "original", "surrogate")
        kind = pa.list_(pa.struct([(n, pa.string()) for n in names]))
        for texts in batches:
            found = [surrogates.replaced(t.decode())[1] for t in utf8(texts)]
            yield pa.array([[dict(zip(names, e, strict=True)) for e in text] for text in found], kind)

    pairs = docs.select(F.explode(entities(F.col("text"))).alias("e")).select("e.kind", "e.surrogate", F.xxhash64("e.original").alias("original"))
    shared = pairs.distinct().groupBy("kind", "surrogate").agg(F.count(F.lit(1)).alias("n_originals"))
    return shared.where("n_originals > 1")
