"""Fill-in-the-middle training texts, arranged with a piece table.

A document is a list of descriptors, each a span of an immutable buffer: the text or the
sentinels.  Cutting splits descriptors, an arrangement permutes them, and the inverse
permutation puts them back; no text is copied until it is written.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from civicseries.llm.text import landed_documents, texts

PLAIN = "plain"
#: The buffer of sentinels, which mark the prefix, the middle and the suffix.
SENTINELS = "<P><M><S>"


class Piece(NamedTuple):
    """Characters ``start`` to ``end`` of one of the buffers."""

    buffer: str
    start: int
    end: int


#: In the order of the text, every part follows its sentinel: <P> prefix <M> middle <S> suffix.
MARKS = [Piece(SENTINELS, k, k + 3) for k in (0, 3, 6)]
#: What each form takes from there, in turn.
ORDERS = {"psm": (0, 1, 4, 5, 2, 3), "spm": (4, 5, 0, 1, 2, 3)}


def written(pieces: Iterable[Piece]) -> str:
    return "".join(p.buffer[p.start:p.end] for p in pieces)


def digest(pieces: Iterable[Piece]) -> str:
    """SHA-256 of what the pieces say, taken one after the other."""
    seen = hashlib.sha256()
    for p in pieces:
        seen.update(p.buffer[p.start:p.end].encode())
    return seen.hexdigest()


def cut(piece: Piece, at: Iterable[int]) -> list[Piece]:
    """The piece split at ascending places of its buffer."""
    places = [piece.start, *at, piece.end]
    return [Piece(piece.buffer, a, b) for a, b in zip(places, places[1:])]


def unit_ends(text: str) -> np.ndarray:
    """Where the units of a text end: runs of the letters A to Z in either case, and single other characters."""
    lower = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32) | 32
    letter = (lower >= ord("a")) & (lower <= ord("z"))
    return np.flatnonzero(~(letter & np.append(letter[1:], False))) + 1


def arranged(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix with their sentinels, in the order of the form."""
    pieces = [p for pair in zip(MARKS, parts) for p in pair]
    return [pieces[k] for k in ORDERS[form]]


def restored(output: str, form: str) -> list[Piece]:
    """The pieces of an output that make up the original text, in its order.

    No part holds a sentinel and none ends inside one, so the first of each kind is the real one.
    """
    whole = Piece(output, 0, len(output))
    if form == PLAIN:
        return [whole]
    places = []
    for k in ORDERS[form][::2]:
        start = output.index(written([MARKS[k // 2]]), places[-1] if places else 0)
        places += [start, start + 3]
    pieces = cut(whole, places)[1:]
    return [pieces[k] for k in np.argsort(ORDERS[form])[1::2]]


def infilled(text: Column, draws: Column, percent: int = 90, suffix_first: int = 20) -> Column:
    """Struct (n, form, prefix_chars, middle_chars, output) of a text cut at two random units.

    ``draws`` is text of at least 32 hexadecimal digits, whose first four groups of eight
    choose the two cuts, whether the text is cut at all (``percent`` of them) and whether
    the suffix comes first (``suffix_first`` percent).  A text that is empty or holds a
    sentinel stays plain.
    """

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def fill(values: pd.Series, drawn: pd.Series) -> pd.DataFrame:
        def one(value: str, hexadecimal: str) -> tuple:
            first, second, share, order = (int(hexadecimal[k:k + 8], 16) for k in (0, 8, 16, 24))
            ends = unit_ends(value)
            n = len(ends)
            if not n or share % 100 >= percent or any(written([m]) in value for m in MARKS):
                return n, PLAIN, None, None, value
            a, b = (int(ends[k - 1]) if k else 0 for k in sorted((first % (n + 1), second % (n + 1))))
            form = "spm" if order % 100 < suffix_first else "psm"
            return n, form, a, b - a, written(arranged(cut(Piece(value, 0, len(value)), (a, b)), form))

        out = pd.DataFrame([one(v, d) for v, d in zip(values, drawn)], columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return fill(text, draws)


@F.pandas_udf(StringType())
def original(output: pd.Series, form: pd.Series) -> pd.Series:
    """The text that an output was made from."""
    return pd.Series([written(restored(o, f)) for o, f in zip(output, form)], dtype=object)


@F.pandas_udf(StructType().add("output_sha256", "string").add("restored_sha256", "string"))
def digests(output: pd.Series, form: pd.Series) -> pd.DataFrame:
    """Hashes of an output and of the text restored from it."""
    return pd.DataFrame([(digest([Piece(o, 0, len(o))]), digest(restored(o, f))) for o, f in zip(output, form)],
                        columns=["output_sha256", "restored_sha256"])


def infilled_documents(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """doc_id with n, form, prefix_chars, middle_chars and output of every document.

    The draws follow from ``seed`` and doc_id, so reruns agree, and repeated rows come out
    alike; a null id draws like an empty one.  Null texts count as empty ones, which stay
    plain; texts of any length are cut as a whole; other columns are ignored.
    """
    draws = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return texts(docs).select("doc_id", infilled(F.col("text"), draws, percent, suffix_first).alias("f")).select("doc_id", "f.*")


def infilling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every landed document was cut, with hashes of its output and of the text restored from that."""
    made = infilled_documents(landed_documents(spark, data_dir))
    return (made.withColumn("d", digests("output", "form"))
            .select("doc_id", "n", "form", "prefix_chars", "middle_chars", "d.output_sha256", "d.restored_sha256"))
