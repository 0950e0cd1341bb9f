"""Secrets in texts: known formats, and values whose guessing cost is high.

Values that stand where a credential is expected (``pwd: ...``) are judged by the
cheapest way to guess them: dynamic programming over all cuts into known words,
dates, repeats, keyboard walks and characters tried one by one.
"""

from __future__ import annotations

import math
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicseries.llm.text import landed_documents, texts

#: Kinds of known formats in the order of ties, then the judged values.
KNOWN = ("assign", "access", "hex")
JUDGED = "value"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private|secret)[_-]?key)"""
    r"""["']?\x20*[:=]\x20*["']?([^\s"'<>]{6,})""", re.I | re.A)
#: One of these is in every text that ASSIGN or CONTEXT can match, in lower case.
HINTS = ("pass", "pwd", "secret", "token", "credential", "key")

#: What stands in a credential's place but only points to it: addresses, variables, settings and calls.
REFERENCE = re.compile(r"(?:[a-z][a-z0-9+.-]*://[^\s:@/]*(?:[/?#:]|$)(?!.*@)|[$%{(<\[]{1,2}[A-Za-z_][\w.-]*[%})>\]]{0,2}[,;.]?$"
                       r"|(?:[A-Za-z_]\w*\.)+[A-Za-z_]\w*(?:[(\[].*)?[,;]?$|[A-Za-z_]\w*\()", re.A)

#: Words tried first when passwords are guessed, most common first.
WORDS = """password qwerty admin welcome login secret letmein monkey dragon master sunshine princess
football baseball shadow superman batman trustno hello freedom whatever charlie michael jordan
summer winter spring autumn monday friday january february march april june july august september
october november december love test guest root user default changeme example sample token none null
true false required optional your here value string text empty unknown the and for with this that
from please enter must field name account email company server database system""".split()
WALKS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|"
                  r"(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
#: Numbers, and runs of letters that are words if they can be spoken.
RUN = re.compile(r"[0-9]{2,}|[A-Z]?[^\W\d_A-Z]{3,}|[A-Z]{4,}")
UNSPOKEN = re.compile(r"[bcdfghjklmnpqrstvwxz]{5}|^[bcdfghjklmnpqrstvwxz]+$", re.I | re.A)
#: Characters that a guesser must try for each kind that a value holds.
ALPHABETS = ((re.compile(r"[0-9]"), 10), (re.compile(r"[a-z]"), 26), (re.compile(r"[A-Z]"), 26), (re.compile(r"[^0-9A-Za-z]"), 33))
#: The longest unit whose repeats are recognised.
UNIT = 16


def guess_cost(value: str, words: dict[str, int]) -> float:
    """Decimal logarithm of the guesses that the cheapest segmentation of ``value`` needs.

    ``words`` maps lower-case words to their rank from 1.  A character tried alone costs as
    many guesses as the kinds of characters in ``value`` have members; in numbers and in
    unknown words, whose letters follow from each other, it costs ten.
    """
    n, low = len(value), value.lower()
    alone = math.log10(sum(size for kind, size in ALPHABETS if kind.search(value)) or 1)
    single = [alone] * n
    for run in RUN.finditer(value):
        if not UNSPOKEN.search(run[0]):
            single[run.start():run.end()] = [1.0] * len(run[0])
    if len(low) != n:
        low = value
    longest = max(map(len, words), default=0)
    same = [[0] * (n + 1) for _ in range(UNIT + 1)]
    for unit in range(1, UNIT + 1):
        for i in range(n - unit - 1, -1, -1):
            same[unit][i] = same[unit][i + 1] + 1 if low[i] == low[i + unit] else 0
    best = [0.0] + [math.inf] * n

    def reach(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    for i in range(n):
        reach(i + 1, best[i] + single[i])
        for end in range(i + 3, min(n, i + longest) + 1):
            if rank := words.get(low[i:end]):
                capitals = 0 if value[i:end] == low[i:end] else math.log10(2) if value[i:end].istitle() else 1
                reach(end, best[i] + math.log10(rank) + 0.5 + capitals)
        if date := DATE.match(value, i):
            reach(date.end(), best[i] + (2 if date.end() - i == 4 else math.log10(365 * 100)))
        for unit in range(1, UNIT + 1):
            times = same[unit][i] // unit + 1
            if times > 1:
                reach(i + times * unit, best[i] + sum(single[i:i + unit]) + math.log10(times))
        for row in WALKS:
            at = row.find(low[i])
            for step in (1, -1) if at >= 0 else ():
                end, k = i + 1, at + step
                while end < n and 0 <= k < len(row) and low[end] == row[k]:
                    end, k = end + 1, k + step
                if end - i >= 3:
                    reach(end, best[i] + 1.5 + math.log10(end - i))
    return best[n]


def find(text: str, words: dict[str, int], least: float) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets in order; ``kind`` indexes KNOWN, beyond it JUDGED."""
    found = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    low = text.lower()
    if any(hint in low for hint in HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(1), 3, m.end(1)) for m in CONTEXT.finditer(text)
                  if not REFERENCE.match(m[1]) and guess_cost(m[1], words) >= least]
    return sorted(found)


def secret_spans(text: Column, words: list[str] | None = None, least: float = 10.0) -> Column:
    """Array of (kind, start, end) of the secrets in a text, by start, in code points, ``end`` exclusive.

    Kinds: ``assign`` (a value given to a credential name), ``access`` (access key ids),
    ``hex`` (long lower-case hexadecimal runs) and ``value``: what stands in a credential's
    place, is no address or name of a variable, and takes 10 ** ``least`` guesses or more.  ``words`` are the guesser's words,
    most common first.  A null or empty text has no secrets.
    """
    ranks = {w: k for k, w in reversed(list(enumerate(words or WORDS, 1)))}
    kinds = (*KNOWN, JUDGED)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(values: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": kinds[k], "start": a, "end": b} for a, k, b in find(t or "", ranks, least)]
                          for t in values], dtype=object)

    return scan(text)


def redacted(text: Column, words: list[str] | None = None, least: float = 10.0, mark: str = "[secret]") -> Column:
    """``text`` with every secret, overlapping ones together, replaced by ``mark``; null stays null."""
    ranks = {w: k for k, w in reversed(list(enumerate(words or WORDS, 1)))}

    @F.pandas_udf("string")
    def clean(values: pd.Series) -> pd.Series:
        def one(t: str | None) -> str | None:
            parts, at = [], 0
            for start, _, end in find(t, ranks, least) if t else ():
                if start >= at:
                    parts += [t[at:start], mark]
                at = max(at, end)
            return "".join([*parts, t[at:]]) if parts else t
        return pd.Series([one(t) for t in values], dtype=object)

    return clean(text)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every landed document.

    Returns doc_id, the number of spans of each known format, base_sha256 (digest of
    those spans as ``kind:start:end``, comma-joined) and spans (all of them, written
    likewise).  Repeated rows are scanned alike; an empty table gives no rows.
    """
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = texts(landed_documents(spark, data_dir)).select("doc_id", secret_spans(F.col("text")).alias("found"))

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, KNOWN),
        F.sha2(written(F.filter("found", lambda s: s["kind"] != JUDGED)), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"))
