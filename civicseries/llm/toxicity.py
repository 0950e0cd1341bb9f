"""Toxic documents, found by their words' parts.

A word is the mean of its subwords' vectors, a passage the mean of its words, and a linear
softmax judges the passage; vectors and softmax are learned together.  Misspellings share
most subwords with the word they stand for, so they are caught without being seen before.
A document is as toxic as its worst passage, which is how insults in long texts stand out.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicseries.llm.text import landed_documents, texts
from civicseries.session import table

WORDS = re.compile(r"[^\W\d_]+")
#: Subwords are strings of 3 to 5 characters, word ends included, and the whole word; they share 2**BITS vectors.
LENGTHS, BITS = (3, 4, 5), 17
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Words of a passage, and how many words are scored at a time.
PASSAGE, CHUNK = 3, 99_999
#: A score from which a document counts as toxic.
TOXIC = 0.7


class Model(NamedTuple):
    """What each subword adds to the odds of a passage, and where these start."""

    weights: np.ndarray
    bias: float


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word, subword): positions in ``words`` and numbers of the subwords there."""
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    spaces = np.flatnonzero(codes == 32)
    word = np.cumsum(codes == 32)[:-1] - 1
    at = np.arange(len(word))
    end = spaces[word + 1]
    owners, marks = [], []
    mark = codes[:-1]
    with np.errstate(over="ignore"):
        for n in range(2, max(LENGTHS) + 1):
            mark = mark[:len(codes) - n + 1] * FACTOR + codes[n - 1:]
            if n in LENGTHS:
                inside = at[:len(mark)] + n - 1 <= end[:len(mark)]
                owners.append(word[:len(mark)][inside])
                marks.append(mark[inside] + np.uint64(n))
        powers = np.cumprod(np.full(int((end - spaces[word]).max(initial=0)) + 1, FACTOR))
        whole = np.add.reduceat(codes[:-1] * powers[at - spaces[word]], spaces[:-1]) if words else codes[:0]
        owners.append(np.arange(len(words)))
        marks.append(whole)
        marks = np.concatenate(marks) * FACTOR
    return np.concatenate(owners), ((marks ^ (marks >> np.uint64(29))) * FACTOR >> np.uint64(64 - BITS)).astype(np.int64)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of ranges that start at ``starts``, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def fit(documents: list[str], toxic: np.ndarray, size: int = 8, steps: int = 1200, rate: float = 0.5,
        decay: float = 0.001, batch: int = 64, seed: int = 1) -> Model:
    """A model of texts and their labels (0 or 1).

    Only a document's label is known, not where it is toxic.  So in every pass each document
    teaches through the passage that the model holds for its worst, among a random half of
    them, and clean documents through a random passage as well.
    """
    numbers: dict[str, int] = {}
    found = [[numbers.setdefault(w, len(numbers)) for w in WORDS.findall(t.lower())] for t in documents]
    words = np.array([w for f in found for w in f], dtype=np.int64)
    lengths = np.array([len(f) for f in found])
    if not len(words) or len(set(toxic[lengths > 0].tolist())) < 2:
        return Model(np.zeros(1 << BITS, dtype=np.float32), -20.0)
    passages = -(-lengths // PASSAGE)
    document = np.repeat(np.arange(len(documents)), passages)
    starts = _spread(np.zeros(len(documents), dtype=np.int64), passages) * PASSAGE + np.repeat(np.cumsum(lengths) - lengths, passages)
    sizes = np.diff(np.append(starts, len(words)))
    owner, parts = subwords(list(numbers))
    order = np.argsort(owner, kind="stable")
    parts, part_sizes = parts[order], np.bincount(owner, minlength=len(numbers))
    part_starts = np.cumsum(part_sizes) - part_sizes

    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (1 << BITS, size)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.1, (size, 2)), np.zeros(2)
    step = 0
    while step < steps:
        word_lean = np.add.reduceat((vectors @ (softmax[:, 1] - softmax[:, 0]))[parts], part_starts) / part_sizes
        lean = np.add.reduceat(word_lean[words], starts) / sizes
        lean[rng.random(len(lean)) < 0.5] -= 1000
        worst = np.lexsort((lean, document))[np.cumsum(passages)[passages > 0] - 1]
        other = rng.integers(0, len(starts), len(worst))
        chosen = rng.permutation(np.concatenate((worst, other[toxic[document[other]] == 0])))
        # What few documents support fades again.
        kept = (1 - decay) ** (len(chosen) / batch)
        vectors *= kept
        softmax *= kept ** 0.25
        for k in range(0, len(chosen), batch):
            p = chosen[k:k + batch]
            at = words[_spread(starts[p], sizes[p])]
            row = np.repeat(np.repeat(np.arange(len(p)), sizes[p]), part_sizes[at])
            used = parts[_spread(part_starts[at], part_sizes[at])]
            share = (np.repeat(1 / part_sizes[at], part_sizes[at]) / sizes[p][row])[:, None]
            mean = np.zeros((len(p), size))
            np.add.at(mean, row, vectors[used] * share)
            odds = np.exp(np.clip(mean @ softmax + bias, -30, 30))
            wrong = odds / odds.sum(axis=1, keepdims=True)
            wrong[np.arange(len(p)), toxic[document[p]]] -= 1
            pace = rate * (1 - step / steps)
            change = (wrong @ softmax.T)[row] * share * 10 * pace
            softmax -= np.clip(mean.T @ wrong, -8, 8) * pace / 8
            bias -= wrong.sum(axis=0) * pace / batch
            np.subtract.at(vectors, used, change.astype(np.float32))
            step += 1
            if step == steps:
                break
    return Model((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def score(documents: Iterable[str], model: Model) -> Iterator[float]:
    """Each text's score, 0 to 1, that of its worst passage; 0 without a word."""
    for text in documents:
        matches = WORDS.finditer(text.lower())
        worst = -np.inf
        while words := [m[0] for m in islice(matches, CHUNK)]:
            owner, parts = subwords(words)
            lean = np.bincount(owner, weights=model.weights[parts]) / np.bincount(owner)
            starts = np.arange(0, len(words), PASSAGE)
            passages = np.add.reduceat(lean, starts) / np.diff(np.append(starts, len(words)))
            worst = max(worst, passages.max())
        yield float(1 / (1 + np.exp(-worst - model.bias)))


def learn(docs: DataFrame, labels: DataFrame, rows: int = 2000) -> Model:
    """A model of at most ``rows`` toxic and as many clean documents, drawn by a hash of doc_id.

    ``labels`` has doc_id and toxic (1 or 0); other labels and null ids teach nothing.  With
    only one kind of document there is nothing to tell apart, and every score is near 0.
    """
    usable = labels.select("doc_id", "toxic").filter("doc_id is not null and toxic in (0, 1)")
    draw = [F.xxhash64("doc_id"), "doc_id"]
    drawn = usable.filter("toxic = 1").orderBy(*draw).limit(rows).union(usable.filter("toxic = 0").orderBy(*draw).limit(rows))
    # Twice ``rows`` ids at most, so the broadcast and what reaches the driver are bounded.
    sample = (docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(drawn), "doc_id")
              .select("toxic", "text").collect())
    sample.sort(key=lambda r: (r["toxic"], r["text"]))
    return fit([r["text"] for r in sample], np.array([r["toxic"] for r in sample], dtype=np.int64))


def toxicity(text: Column, model: Model) -> Column:
    """Score of a text, 0 to 1; 0 where there is no word."""

    @F.pandas_udf("double")
    def judged(values: pd.Series) -> pd.Series:
        return pd.Series(list(score(values, model)), dtype=float)

    return judged(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """A third of the documents whose labels are never learned from, by checksum of the id; null ids are not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every landed document: doc_id, held_out, score and predicted (1 or 0).

    Labels of the documents held out are not learned from.  Null and empty texts score 0,
    repeated rows alike; texts of any length are read as a whole.
    """
    docs, labels = landed_documents(spark, data_dir), table(spark, data_dir, "labels")
    model = learn(docs, labels.filter(~held_out(F.col("doc_id"))))
    judged = texts(docs).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return judged.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
