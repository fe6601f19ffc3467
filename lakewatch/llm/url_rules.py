"""URL filter: all glob rules are simulated at once as one bit-parallel automaton.

Every rule is a row of states packed into 64-bit words, one bit a state (Shift-And).  A step
over one character shifts all states forward where the character fits and keeps those that a
wildcard lets stay, for every rule together.  Batches of URLs take each step as one numpy
operation, so the work grows with the characters of the URLs, not with URLs times rules.

In a rule ``?`` is one character and ``*`` any run of characters within a host or path part
(no ``/``); ``**`` is any run.  Rules are matched with the canonical URL: lower-cased host
and path, without scheme, query and fragment.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewatch.llm.common import ascii_lower
from lakewatch.session import ship_package
from lakewatch.sources.tables import read_table

#: Sites by host suffix and path prefix: (verdict, rule).  The longest fitting rule wins.
SITE_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
#: Globs that block a page where no site rule fits.
BLOCKED = ["*spam*/**", "*spam*", "*casino*/**", "ads.*/**", "*.ads.*/**", "**/wp-login.php", "**/*.exe", "**/*.zip"]


def site_globs(rule: str) -> list[str]:
    """The globs of a site rule: the host itself and its subdomains, with every path that starts so."""
    return [f"{rule}**", f"*.{rule}**"]


class GlobAutomaton:
    """Multiword Shift-And automaton of many globs."""

    def __init__(self, globs: list[str]):
        accepts: list[str | None] = []  # what leads into a state: a character, "?" for any but "/", None for a first state
        stays: dict[int, str] = {}  # states with a wildcard: "*" or "**"
        self.last = []
        for glob in globs:
            accepts.append(None)
            for part in re.findall(r"\*\*|.", glob, re.S):
                if part in ("*", "**"):
                    stays[len(accepts) - 1] = max(part, stays.get(len(accepts) - 1, ""))
                else:
                    accepts.append("any" if part == "?" else part)
            self.last.append(len(accepts) - 1)
        self.first = [0, *(x + 1 for x in self.last[:-1])]
        letters = sorted({a for a in accepts if a and len(a) == 1} | {"/"})
        self.codes = np.array([ord(c) for c in letters])
        n_words = -(-len(accepts) // 64)
        self.step = np.zeros((len(letters) + 1, n_words), np.uint64)
        self.stay = np.zeros_like(self.step)
        self.start = np.zeros(n_words, np.uint64)
        for i in self.first:
            self._set(self.start, i)
        for k, c in enumerate([*letters, None]):  # the last class is every other character
            for i, a in enumerate(accepts):
                if a is not None and (a == c or a == "any" and c != "/"):
                    self._set(self.step[k], i)
                if i in stays and (c != "/" or stays[i] == "**"):
                    self._set(self.stay[k], i)

    @staticmethod
    def _set(mask: np.ndarray, i: int) -> None:
        mask[i // 64] |= np.uint64(1 << i % 64)

    def matches(self, texts: list[str]) -> np.ndarray:
        """Boolean array (texts x globs): which globs fit each whole text."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        lengths = np.array([len(texts[i]) for i in order], int)
        codes = np.frombuffer("".join(texts[i] for i in order).encode("utf-32-le", "surrogatepass"), np.uint32)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        kinds = np.where(self.codes[at] == codes, at, len(self.codes))
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(int) if len(texts) else lengths
        state = np.tile(self.start, (len(texts), 1))
        for j in range(lengths.max(initial=0)):
            n = int(np.searchsorted(-lengths, -j))  # the texts longer than j come first
            kind, now = kinds[starts[:n] + j], state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.step[kind]) | (now & self.stay[kind])
        last = np.array(self.last)
        found = np.empty((len(texts), len(last)), bool)
        found[order] = (state[:, last // 64] >> (last % 64).astype(np.uint64)) & np.uint64(1) == 1
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty where it is NULL or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = ascii_lower(F.regexp_extract(rest, r"^([^/?#]*)", 1))
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]] = SITE_RULES, blocked: list[str] = BLOCKED) -> DataFrame:
    """One row per page row: ``page_id, host, path, rule, verdict``.

    ``rule`` is the longest fitting site rule; without one the verdict is ``block`` where a
    blocked glob fits and else ``allow``.  Of equal rules the first counts.
    """
    ranked = sorted(rules, key=lambda r: -len(r[1]))
    globs = [(k, g) for k, (_, rule) in enumerate(ranked) for g in site_globs(rule)] + [(len(ranked), g) for g in blocked]
    ship_package(pages.sparkSession)
    owner, patterns = np.array([k for k, _ in globs], int), [g for _, g in globs]

    @F.pandas_udf("int")
    def first_fit(urls: pd.Series) -> pd.Series:
        """The place of the first rule that fits, len(rules) for a blocked glob, one more for none."""
        automaton, none = GlobAutomaton(patterns), len(ranked) + 1
        return pd.Series(np.where(automaton.matches(urls.tolist()), owner, none).min(axis=1, initial=none))

    host, path = host_and_path(pages["url"])
    found = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("fit", first_fit(F.concat("host", "path")))
    names = F.array(*[F.lit(rule) for _, rule in ranked]).cast("array<string>")
    verdicts = F.array(*[F.lit(v) for v, _ in ranked], F.lit("block"), F.lit("allow"))
    return found.select("page_id", "host", "path", F.get(names, F.col("fit")).alias("rule"), F.get(verdicts, F.col("fit")).alias("verdict"))


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return judge_urls(read_table(spark, tables, "pages"))
