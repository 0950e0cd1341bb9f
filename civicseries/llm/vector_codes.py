"""Vectors as short codes: each part of a vector is replaced by the nearest entry of a codebook.

All arithmetic is in whole numbers, so results do not depend on order or machine.  Parts and
entries are compared after a Walsh-Hadamard transform, which keeps distances (times its
length) but moves most of them into the first coefficients: summed in order of sequency,
most entries are out of the running after one or two.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicseries.session import checkpointed, table

#: A component of 1 becomes this whole number.
SCALE = 256


def walsh(values: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform along the last axis, padded with zeros to a power of two, in order of sequency."""
    size = 1 << (values.shape[-1] - 1).bit_length()

    def transformed(m: np.ndarray) -> np.ndarray:
        h = 1
        while h < size:
            pairs = m.reshape(*m.shape[:-1], -1, 2, h)
            a, b = pairs[..., 0, :], pairs[..., 1, :]
            m = np.stack((a + b, a - b), axis=-2).reshape(m.shape)
            h *= 2
        return m

    changes = np.count_nonzero(np.diff(transformed(np.eye(size, dtype=np.int64))), axis=-1)
    padding = [(0, 0)] * (values.ndim - 1) + [(0, size - values.shape[-1])]
    return transformed(np.pad(values, padding))[..., np.argsort(changes)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the entry nearest to each part (rows of integers); ties to the lower index."""
    x, c = walsh(parts), walsh(entries)
    first = (x[:, None, 0] - c[None, :, 0]) ** 2
    # What the entry nearest in the first coefficient reaches in all, no other needs to exceed.
    bound = ((x - c[first.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(first <= bound[:, None])
    distance = first[row, entry]
    for k in range(1, x.shape[1]):
        distance = distance + (x[row, k] - c[entry, k]) ** 2
        stay = distance <= bound[row]
        row, entry, distance = row[stay], entry[stay], distance[stay]
    rows = np.arange(len(x))
    least = np.minimum.reduceat(distance, np.searchsorted(row, rows)) if len(x) else distance
    hit = distance == least[row]
    return entry[hit][np.searchsorted(row[hit], rows)], least // x.shape[1]


def whole_parts(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Vectors as whole numbers, floor(256 x), cut into ``parts`` of ``width``; short vectors end in zeros.

    Components are held within the range in which no sum of squares can leave 64 bits
    (about 2**19 in either direction for vectors of 64).
    """
    limit = isqrt(2**61 // max((1 << (width - 1).bit_length()) ** 2, parts * width))
    lengths = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = np.clip(np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE), -limit, limit)
    out = np.zeros((len(lengths), parts * width), dtype=np.int64)
    out[np.arange(parts * width) < lengths[:, None]] = flat.astype(np.int64)
    return out.reshape(len(lengths), parts, width)


def _assigned(values: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (row, part) and errors (row, part)."""
    found = [nearest_entries(values[:, p], codebooks[p]) for p in range(values.shape[1])]
    return np.stack([c for c, _ in found], axis=1), np.stack([e for _, e in found], axis=1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding and label of the rows whose vector is there and all finite."""
    finite = F.forall("embedding", lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    return vectors.select("vec_id", "embedding", "label").filter(finite)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b for b in batches if b.num_rows)


def learn(rows: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks (part, entry, position) of whole numbers for the usable vectors ``rows``.

    They start as the parts of the first vectors by vec_id (null ids last, then by vector)
    and move to the floored mean of their parts in each round; entries without parts stay.
    A round sends one sum for each number of the codebooks and task, so its shuffle does
    not grow with the vectors.
    """
    longest = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(-(-longest // parts), 1)
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow()
    codebooks = whole_parts(first["embedding"].combine_chunks(), parts, width).swapaxes(0, 1)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], dtype=np.int64)
        for b in _batches(batches):
            values = whole_parts(b["embedding"], parts, width)
            where = np.arange(parts), _assigned(values, codebooks)[0]
            np.add.at(total, where, values)
            np.add.at(count, where, 1)
        part, entry = np.nonzero(count)
        for k in range(width):
            yield pa.record_batch([pa.array(x) for x in (part, entry, np.full(len(part), k), total[part, entry, k], count[part, entry])],
                                  names=["part", "entry", "position", "total", "n"])

    for _ in range(rounds):
        found = rows.select("embedding").mapInArrow(sums, "part long, entry long, position long, total long, n long")
        # One row for each number in the codebooks.
        for r in found.groupBy("part", "entry", "position").agg(
                F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
            codebooks[r["part"], r["entry"], r["position"]] = int(r["total"]) // r["n"]
    return codebooks


def encoded(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """vec_id, label, code (two hexadecimal digits for each part's entry) and error of usable vectors."""
    parts, _, width = codebooks.shape

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in _batches(batches):
            codes, errors = _assigned(whole_parts(b["embedding"], parts, width), codebooks)
            text = [c.tobytes().hex() for c in codes.astype(np.uint8)]
            yield pa.record_batch([b["vec_id"], b["label"], pa.array(text), pa.array(errors.sum(axis=1))],
                                  names=["vec_id", "label", "code", "error"])

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("vec_id", "label"))
    return rows.mapInArrow(encode, f"{kinds}, code string, error long")


def decoded(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``codes`` with the vector that each code stands for, in the scale of the originals."""
    parts, _, width = codebooks.shape
    books = (codebooks / SCALE).tolist()

    @F.pandas_udf("array<double>")
    def vector(code):
        return code.map(lambda c: [x for p, e in enumerate(bytes.fromhex(c)) for x in books[p][e]])

    return codes.withColumn("embedding", vector("code"))


def coded_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """Codes of a table (vec_id, embedding, label), learned from and applied to all of it.

    Returns vec_id, code, error (squared distance to what the code stands for, in whole
    numbers), label_error (the sum over equal labels, nulls together) and codebooks_sha256.
    Vectors that are null or hold null or non-finite components are left out; shorter
    vectors count as ending in zeros; repeated rows each count; fewer vectors than entries
    give smaller codebooks, and an empty table no rows; other columns are ignored.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has two hexadecimal digits for each part, so entries must be 1 to 256")
    rows = usable_vectors(vectors)
    codebooks = learn(rows, parts, entries, rounds)
    mark = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    codes = checkpointed(encoded(rows, codebooks))
    sums = codes.groupBy(F.col("label").alias("own")).agg(F.sum(F.col("error").cast("decimal(38,0)")).cast("long").alias("label_error"))
    return (codes.join(sums, F.col("label").eqNullSafe(F.col("own")))
            .select("vec_id", "code", "error", "label_error", F.lit(mark).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all landed embeddings: 16 parts with 64 entries each, after two rounds of learning."""
    return coded_vectors(table(spark, data_dir, "embeddings"))
