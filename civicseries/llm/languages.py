"""Language identification by compression.

A text is compressed once with each language's dictionary of raw sample text; the
language whose dictionary gives the smallest output wins.  Narrow wins are marked,
so that a caller can reject them.
"""

from __future__ import annotations

import re

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicseries.llm.text import landed_documents, texts

UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Characters compressed at a time: long texts must not teach the compressor more than the dictionary does.
PIECE = 4096


def plain(text: str | None) -> str:
    """Lower-case letters of a text with single spaces for everything else."""
    return NOT_LETTERS.sub(" ", (text or "").lower()).strip()


def learn(labelled: DataFrame, documents: int = 50, characters: int = 200) -> dict[str, bytes]:
    """A raw-content dictionary per language from a bounded sample of labelled rows.

    ``labelled`` has doc_id, text and lang.  Each language gives the first ``characters``
    of at most ``documents`` texts, drawn by a hash of doc_id over the whole table: small
    dictionaries tell languages apart best, as short matches stay cheap.  Rows with a null
    text, lang or doc_id teach nothing.
    """
    usable = labelled.select("doc_id", "lang", "text").filter("doc_id is not null and lang is not null and text is not null")
    draw = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = (usable.select("doc_id", "lang").withColumn("k", F.row_number().over(draw))
             .filter(F.col("k") <= documents).select("doc_id", "lang", "k"))
    # At most ``documents`` short rows per language, so the broadcast is bounded.
    sample = (usable.join(F.broadcast(drawn), ["doc_id", "lang"])
              .select("lang", "k", F.substring("text", 1, characters).alias("text")).distinct().collect())
    learned: dict[str, dict[str, None]] = {}
    for row in sorted(sample, key=lambda r: (r["lang"], -r["k"], r["text"])):
        learned.setdefault(row["lang"], {})[plain(row["text"])] = None
    return {lang: " ".join(parts).encode() for lang, parts in learned.items()}


def predicted(text: Column, learned: dict[str, bytes], margin: float = 0.01) -> Column:
    """Struct (lang, score, accepted) for a text.

    ``score`` is the share by which the best language's output is smaller than the next
    one's.  Ties go to the first language by name.  ``accepted`` is false when the score
    is under ``margin`` and for texts without a letter, whose language is ``und``.
    """
    names = sorted(learned)

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(values: pd.Series) -> pd.DataFrame:
        coders = [zstandard.ZstdCompressor(
            level=9, write_content_size=False,
            dict_data=zstandard.ZstdCompressionDict(learned[k], dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for k in names]
        empty = [len(c.compress(b"")) for c in coders]

        def one(value: str | None) -> tuple[str, float, bool]:
            letters = plain(value)
            # Numbers such as ½ and ² are left, but are no letters.
            if not any(map(str.isalpha, letters)) or not names:
                return UNKNOWN, 0.0, False
            pieces = [letters[i:i + PIECE].encode() for i in range(0, len(letters), PIECE)]
            sizes = [sum(len(c.compress(p)) - e for p in pieces) for c, e in zip(coders, empty)]
            order = sorted(range(len(names)), key=lambda k: (sizes[k], k))
            if len(order) == 1:
                return names[0], 1.0, True
            score = 1 - sizes[order[0]] / max(sizes[order[1]], 1)
            return names[order[0]], score, score >= margin

        return pd.DataFrame([one(v) for v in values], columns=["lang", "score", "accepted"])

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents that is never learned from, by checksum of the id; null ids are not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every landed document, learned from the labels of the documents not held out.

    Returns doc_id, held_out, lang_pred, score and accepted.  A text that is null or has
    no letter gets ``und``; repeated rows are judged alike; an empty table gives no rows.
    """
    docs = landed_documents(spark, data_dir)
    learned = learn(docs.filter(~held_out(F.col("doc_id"))))
    judged = texts(docs).select("doc_id", predicted(F.col("text"), learned).alias("p"))
    return judged.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("p.lang").alias("lang_pred"),
                         F.col("p.score").alias("score"), F.col("p.accepted").alias("accepted"))
