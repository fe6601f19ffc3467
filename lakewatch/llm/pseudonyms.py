"""Personal data: valid numbers, dates and addresses become pseudonyms of the same format.

Each value is validated, reduced to a number of its domain (card digits without the check
digit, days since 1900, the letters and digits of a mail name) and moved to another number of
the same domain by a keyed Feistel network.  Where the network's domain is larger than the
value's, it is walked until it comes back inside.  The mapping is one to one: equal values get
equal pseudonyms in every document and spelling, different ones stay different, and the holder of the
key can go back.

The work is per text, without a shuffle.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.session import ship_package
from lakewatch.sources.tables import read_table

#: Session setting with the key.  Without it the key below is used, which protects nothing from readers of this file.
KEY_SETTING = "lakewatch.pseudonym.key"
EXAMPLE_KEY = "example key"

ROUNDS = 8
KINDS = ["mail", "token", "date", "address", "phone", "card", "social"]

_FOUND = re.compile(
    r"""(?<![\w.+-])(?P<mail>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)
    |(?<!\w)(?P<token>(?=[0-9]*[a-fA-F])(?=[a-fA-F]*[0-9])[0-9a-fA-F]{32,64})(?!\w)
    |(?<![\w.-])(?P<date>\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4})(?![\w-]|\.\d)
    |(?<![\w.])(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\w|\.\d)
    |(?<![\w-])(?P<social>\d{3}-\d\d-\d{4})(?![\w-])
    |(?<!\w)(?P<phone>\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4})(?!\w)
    |(?<![\w.-])(?P<national>(?:1[ .-])?(?:\(\d{2,5}\)[ .-]?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}|\d{3}[ ]\d{3}[ ]\d{4})
        |0\d{1,4}[ /-]\d{2,4}(?:[ -]?\d{2,4}){1,3})(?![\w-]|\.\d)
    |(?<![\w-])(?P<card>\d(?:[ -]?\d){12,18})(?![\w-])""",
    re.X | re.A,
)
_FIRST_DAY, _DAYS = dt.date(1900, 1, 1), (dt.date(2100, 1, 1) - dt.date(1900, 1, 1)).days
_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def check_digit(digits: str) -> str:
    """The digit that makes a card number valid (Luhn)."""
    total = sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits))))
    return str(-total % 10)


class Pseudonyms:
    """Replaces personal data by keyed pseudonyms, and back."""

    def __init__(self, key: str):
        self.key = hashlib.sha256(key.encode()).digest()

    def _round(self, kind: str, size: int, i: int, seen: int, length: int) -> bytes:
        if length <= hashlib.blake2b.MAX_DIGEST_SIZE:
            return hashlib.blake2b(f"{kind}:{size}:{i}:{seen}".encode(), key=self.key, digest_size=length).digest()
        return hashlib.shake_256(self.key + f"{kind}:{size:x}:{i}:{seen:x}".encode()).digest(length)

    def permute(self, x: int, size: int, kind: str, back: bool = False) -> int:
        """Another number below ``size``, one to one."""
        if size < 2:
            return x
        half = (max(2, (size - 1).bit_length()) + 1) // 2
        mask = (1 << half) - 1
        while True:
            left, right = x >> half, x & mask
            for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
                seen = left if back else right
                h = self._round(kind, size, i, seen, half // 8 + 1)
                mixed = (right if back else left) ^ int.from_bytes(h, "big") & mask
                left, right = (mixed, left) if back else (right, mixed)
            x = left << half | right
            if x < size:
                return x

    def _digits(self, digits: str, kind: str, back: bool) -> str:
        return str(self.permute(int(digits), 10 ** len(digits), kind, back)).zfill(len(digits))

    def _characters(self, text: str, kind: str, back: bool) -> str:
        """Letters become letters and digits digits, all by one permutation; case and marks stay."""
        sets = [_LETTERS if c in _LETTERS else "0123456789" if c in "0123456789" else None for c in text.lower()]
        x, size = 0, 1
        for c, s in zip(text.lower(), sets):
            if s:
                x, size = x * len(s) + s.index(c), size * len(s)
        x = self.permute(x, size, kind, back)
        out = []
        for c, s in zip(reversed(text), reversed(sets)):
            if s:
                x, k = divmod(x, len(s))
                c = s[k].upper() if c.isupper() else s[k]
            out.append(c)
        return "".join(reversed(out))

    def _date(self, value: str, back: bool) -> str | None:
        """Dates are read with the day first where that is possible, else with the month first; the pseudonym is read the same way."""
        for form in ["%Y-%m-%d"] if value[4] == "-" else [f"%d{value[2]}%m{value[5]}%Y", f"%m{value[2]}%d{value[5]}%Y"]:
            try:
                day = (dt.datetime.strptime(value, form).date() - _FIRST_DAY).days
            except ValueError:
                continue
            if not 0 <= day < _DAYS:
                return None
            while True:
                day = self.permute(day, _DAYS, "date", back)
                new = _FIRST_DAY + dt.timedelta(day)
                if form[1] != "m" or new.day > 12:
                    return new.strftime(form)
        return None

    def replace(self, kind: str, value: str, back: bool = False) -> str | None:
        """The pseudonym of one value; None if it isn't valid."""
        if kind == "mail":
            name, _, host = value.rpartition("@")
            return f"{self._characters(name, kind, back)}@{host}"
        if kind == "token":
            number = self.permute(int(value, 16), 16 ** len(value), kind, back)
            return f"{number:0{len(value)}{'X' if value.isupper() else 'x'}}"
        if kind == "address":
            parts = [int(p) for p in value.split(".")]
            if max(parts) > 255 or value != ".".join(map(str, parts)):
                return None
            return ".".join(map(str, self.permute(int.from_bytes(bytes(parts), "big"), 2**32, kind, back).to_bytes(4, "big")))
        if kind == "date":
            return self._date(value, back)
        digits = re.sub(r"\D", "", value)
        if kind == "card":
            if check_digit(digits[:-1]) != digits[-1]:
                return None
            new = self._digits(digits[:-1], kind, back)
            new += check_digit(new)
        elif kind == "national":
            new = digits[0] + self._digits(digits[1:], "phone", back)  # the first digit may be a prefix, and stays
        else:
            code = re.match(r"\+\d{1,3}(?=\D)|\+\d|", value)[0][1:]  # a country code stays
            new = code + self._digits(digits[len(code):], kind, back)
        left = iter(new)
        return re.sub(r"\d", lambda _: next(left), value)

    def apply(self, text: str | None, back: bool = False) -> tuple[str | None, Counter]:
        """The text with pseudonyms, and how many values of each kind were replaced."""
        counts: Counter = Counter()

        def swap(m: re.Match) -> str:
            new = self.replace(m.lastgroup, m[0], back)
            counts["phone" if m.lastgroup == "national" else m.lastgroup] += new is not None
            return m[0] if new is None else new

        return (None if text is None else _FOUND.sub(swap, text)), counts


def pseudonymise(documents: DataFrame, key: str, back: bool = False) -> DataFrame:
    """One row per document row: ``doc_id``, ``text`` with pseudonyms and ``n_<kind>``, the values replaced.

    NULL texts stay NULL, texts without personal data stay as they are.  ``back`` restores the values.
    """
    ship_package(documents.sparkSession)
    schema = documents.select("doc_id", "text").schema.simpleString()[7:-1].replace(":", " ")

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = Pseudonyms(key)
        for frame in frames:
            done = [names.apply(t, back) for t in frame["text"]]
            yield frame.assign(text=pd.Series([t for t, _ in done], frame.index, object), **{f"n_{k}": [c[k] for _, c in done] for k in KINDS})

    return documents.select("doc_id", "text").mapInPandas(batches, schema + "".join(f", n_{k} int" for k in KINDS))


def pseudonymous_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data."""
    return pseudonymise(read_table(spark, tables, "documents"), spark.conf.get(KEY_SETTING, EXAMPLE_KEY))
