"""Quality rules that clean line by line before they judge a document.

Lines that look like navigation, boilerplate or unfinished text are removed
first; a document is rejected when too little of it remains, or when it is too
short or repeats itself.  Everything is a column expression over one row, so the
job is a single scan without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicseries.llm.text import texts, words
from civicseries.session import table

#: Characters that count as symbols.
SYMBOLS = r"[#*$%&|<>]"
#: Words in a window that is looked up for repeats.
WINDOW = 8
#: A finished line ends in one of these marks of any script, closing quotes and brackets aside:
#: Latin, Chinese and Japanese, Arabic and Urdu, Devanagari, Armenian, Ethiopic, Khmer, Burmese, Tibetan.
LINE_END = r"""[.!?:;,…。！？：；，、｡؟۔؛،।॥։።፧፨។៕၊။།༎]["'”’»›“)\]」』）】]*\s*$"""
#: Phrases of page furniture.
BOILERPLATE = (r"(?i)\b(cookies? policy|privacy policy|terms of (use|service)|all rights reserved|"
               r"enable javascript|sign in|log in|sign up|subscribe to our|skip to content|"
               r"lorem ipsum|read more|click here)\b")


def line_passes(line: Column, short: int = 30) -> Column:
    """True for a line worth keeping.

    A line fails as navigation (``short`` characters at most between at least
    three separators, or a short line without an end), as boilerplate (a short
    line, up to ten times ``short``, with a phrase of page furniture), or for
    having neither an end mark nor the length of a sentence.
    """
    size = F.length(line)
    menu = size - F.length(F.regexp_replace(line, r"\s[|»›·]\s", "")) >= F.greatest(F.lit(9), size / 5)
    return (~menu
            & ~((size <= 10 * short) & line.rlike(BOILERPLATE))
            & ((size > 2 * short) | line.rlike(LINE_END)))


def measure(docs: DataFrame, min_left: float = 0.5) -> DataFrame:
    """One row per input row: counts, the cleaned text and the verdict.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines (lines with a word
    that equal an earlier one), n_repeat_words (words inside windows of eight words
    that occur twice or more in the text), base_failed (under 20 words, or over 30 %
    of them repeated), clean_text (the lines that pass) and kept: false when
    base_failed, or when less than ``min_left`` of the word characters are left.

    A null or empty text has no words and fails.  Repeated rows are judged alike, an
    empty table gives no rows, and other columns are ignored.
    """
    split = texts(docs).select(
        "doc_id", "text", words(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    hashed = split.select(
        "*", F.size("words").alias("n"),
        F.when(F.size("words") < WINDOW, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1))),
                        lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).alias("windows"),
        F.filter("lines", line_passes).alias("good"))
    # Windows sorted by hash stand beside their repeats; most texts have none.
    ordered = hashed.withColumn(
        "sorted",
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"),
               F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
        .otherwise(F.array().cast("array<struct<h:bigint,i:int>>")))

    def twice(x: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get("sorted", k - 1)["h"] == x["h"])
        return F.coalesce(before, F.lit(False)) | F.coalesce(F.get("sorted", k + 1)["h"] == x["h"], F.lit(False))

    starts = ordered.withColumn(
        "starts", F.sort_array(F.transform(F.filter("sorted", twice), lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("starts", lambda s, k: F.least(F.lit(WINDOW), F.get("starts", k + 1) - s)),
        F.lit(0).cast("bigint"), lambda total, step: total + step)
    counted = starts.select(
        "doc_id", F.col("n").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        covered.alias("n_repeat_words"), F.array_join("good", "\n").alias("clean_text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    left = F.length(F.regexp_replace("clean_text", r"[\x20\x09-\x0D]+", ""))
    return counted.select(
        "*", failed.alias("base_failed"),
        (~failed & (left >= min_left * F.col("word_chars"))).alias("kept"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every landed document, without the cleaned text."""
    return measure(table(spark, data_dir, "documents")).drop("clean_text")
