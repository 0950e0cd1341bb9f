"""Groups of near copies by an exact join of shingle sets.

Two texts are linked when their sets of five-word shingles have a Jaccard similarity
of 80 % or more.  Equal sets are joined once.  An inverted index over the rarest
shingles of each set is searched in blocks: its lists are cut by set size, and an entry's
position tells which blocks hold no set that it could be linked with; these are skipped.  A set that is linked with the head
of a list takes over the head's answers, its group, so lists are compared further only
between sets of different groups.  Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicseries.llm.components import components
from civicseries.llm.text import landed_documents, texts
from civicseries.session import checkpointed

SHINGLE = 5
#: Links need this many percent of the union in common.
PERCENT = 80
#: Times that list members are compared with a head before all pairs left are.
HEADS = 2

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
FACTOR = np.uint64(0x9E3779B97F4A7C15)
_rng = np.random.default_rng(5)
BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
PLACE = _rng.integers(1, 2**63, SHINGLE, dtype=np.uint64) | np.uint64(1)


def _stirred(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def _powers(factor: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, factor, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def shingle_hashes(values: Iterable[str], together: int = 1 << 18) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a text of fewer words is one shingle.

    Words and shingles are hashed by prefix sums over ``together`` bytes of texts or a longer one.
    """
    powers = inverse = np.empty(0, dtype=np.uint64)
    texts, size = [], 0

    def hashed() -> Iterator[np.ndarray]:
        nonlocal powers, inverse
        data = LOWER[np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)]
        if len(powers) <= len(data):
            powers, inverse = _powers(int(FACTOR), len(data)), _powers(pow(int(FACTOR), -1, 2**64), len(data))
        edges = np.diff(np.concatenate([[True], BLANK[data]]).view(np.int8))
        starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE[data] * powers[:len(data)])])
        words = _stirred((sums[ends] - sums[starts]) * inverse[starts])
        total = np.zeros(max(len(words) - SHINGLE + 1, 0), dtype=np.uint64)
        for k in range(SHINGLE):
            total += words[k:k + len(total)] * PLACE[k]
        total = _stirred(total)
        first = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
        for i, j in zip(first, first[1:]):
            if j - i < SHINGLE:
                yield _stirred((words[i:j] * PLACE[:j - i]).sum(keepdims=True) + np.uint64(j - i))[:j - i]
                continue
            found = np.sort(total[i:j - SHINGLE + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]

    for value in values:
        text = value.encode()
        if texts and size + len(text) > together:
            yield from hashed()
            texts, size = [], 0
        texts.append(text)
        size += len(text)
    if texts:
        yield from hashed()


def _set_key(hashes: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True)


def _needed(n):
    """Shingles that a set of ``n`` has in common with any linked set, at least."""
    return -(-PERCENT * n // 100)


def shingle_set(text: Column, part: str) -> Column:
    """Struct of the key and size n of a text's set, and ``tokens``: the set ("all"), its "prefix" or "none" of it.

    The prefix is the smallest hashes, so many that linked sets have at least
    ``1 + n / 10`` of them in common.  A text without words has a null key.
    """
    @F.pandas_udf("key bigint, n int, tokens array<bigint>")
    def made(values: pd.Series) -> pd.DataFrame:
        rows = []
        for s in shingle_hashes(values):
            n = len(s)
            keep = {"none": 0, "all": n, "prefix": n - _needed(n) + 1 + n // 10 if n else 0}[part]
            rows.append((_set_key(s) if n else None, n, s[:keep].view(np.int64)))
        keys, sizes, tokens = zip(*rows) if rows else ((), (), ())
        # Among nulls, plain integers would pass through floats and lose digits.
        return pd.DataFrame({"key": pd.array(keys, dtype="Int64"), "n": sizes, "tokens": pd.Series(tokens, dtype=object)})

    return made(text)


def _candidates(docs: DataFrame) -> DataFrame:
    """Distinct sets that may be linked: (key, n, tokens), where ``tokens`` are those in other sets too, rarest first."""
    docs = texts(docs)
    prefixes = (docs.select("doc_id", shingle_set(F.col("text"), "prefix").alias("s"))
                .select("doc_id", "s.key", "s.n", F.explode("s.tokens").alias("token")))
    shared = prefixes.groupBy("token").agg(F.min("key").alias("a"), F.max("key").alias("b")).filter("a < b").select("token")
    likely = checkpointed(prefixes.drop("key").join(shared, "token").groupBy("doc_id", "n").count()
              .filter(F.col("count") >= 1 + F.floor(F.col("n") / 10)).select(F.col("doc_id").alias("likely")).distinct())
    sets = checkpointed(
        docs.join(likely, docs["doc_id"].eqNullSafe(F.col("likely")), "left_semi")
        .select(shingle_set(F.col("text"), "all").alias("s")).select("s.*")
        .filter("key is not null").dropDuplicates(["key"]))
    tokens = sets.select("key", "n", F.explode("tokens").alias("token"))
    held = tokens.groupBy("token").agg(F.count("*").alias("held")).filter("held > 1")
    return checkpointed(
        tokens.join(held, "token").groupBy("key", "n")
        .agg(F.sort_array(F.collect_list(F.struct("held", "token"))).alias("t"))
        .filter(F.size("t") >= F.ceil(PERCENT * F.col("n") / 100))
        .select("key", "n", F.col("t.token").alias("tokens")))


def _reachable(a: str, b: str) -> Column:
    """Whether ``a`` and ``b`` can have enough in common if this list holds their first common shingle.

    By size, and by position: at most the shingles after the two entries are common too.
    """
    def of(name: str) -> tuple[Column, Column]:
        return F.col(f"{name}.n"), F.col(f"{name}.at")

    (n, i), (m, j) = of(a), of(b)
    return ((100 * F.least(n, m) >= PERCENT * F.greatest(n, m))
            & ((100 + PERCENT) * (1 + F.least(n - i, m - j)) >= PERCENT * (n + m)))


def _largest_partner(n: Column, at: Column) -> Column:
    """Size of the largest set with enough in common if the first common shingle is the ``at``-th of ``n``."""
    return F.floor((100 + PERCENT) * (1 + n - at) / PERCENT) - n


def _block(n: Column) -> Column:
    """Block of an index list for sets of size ``n``; linked sets are at most two blocks apart."""
    return F.floor(2 * F.log(n) / F.log(F.lit(100 / PERCENT)) + 1e-9)


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose sets are similar enough."""
    left, right = (sets.select(F.col("key").alias(k), F.col("n").alias(f"n_{k}"), F.col("tokens").alias(f"t_{k}")) for k in "ab")
    common = F.size(F.array_intersect("t_a", "t_b"))
    return (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().join(left, "a").join(right, "b")
            .filter(100 * common >= PERCENT * (F.col("n_a") + F.col("n_b") - common)).select("a", "b"))


def similar_sets(docs: DataFrame) -> DataFrame:
    """(node, root) of the set keys that links join; roots and lone sets are left out."""
    sets = _candidates(docs)
    own = F.size("tokens")
    # Shingles of one set only come first in the order and find nothing; the index holds what follows in the prefix.
    first = F.greatest(F.col("n") - F.ceil(PERCENT * F.col("n") / 100) + 1 - (F.col("n") - own), F.lit(0)).cast("int")
    index = checkpointed(sets.select("key", "n", own.alias("own"), F.posexplode(F.slice("tokens", F.lit(1), first)).alias("at", "token"))
                         .select("token", "key", "n", (F.col("n") - F.col("own") + F.col("at") + 1).alias("at")))
    links, groups = None, None
    for turn in range(HEADS + 1):
        entries = index.withColumn("root", F.col("key"))
        if groups is not None:
            entries = (index.join(groups, F.col("key") == F.col("node"), "left")
                       .select("token", "key", "n", "at", F.coalesce("root", "key").alias("root")))
        # The first head is the member with the fewest rare shingles: the one that others were made from.
        order = F.struct("at", "n") if turn == 0 else F.struct("root", F.xxhash64("key", F.lit(turn)))
        heads = (entries.groupBy("token")
                 .agg(F.min(F.struct(order.alias("order"), "root", "key", "n", "at")).alias("h"),
                      F.min("root").alias("first"), F.max("root").alias("last"))
                 .filter("first < last").select("token", "h"))
        if turn < HEADS:
            pairs = (entries.select("token", F.struct("root", "key", "n", "at").alias("e")).join(heads, "token")
                     .filter((F.col("e.root") != F.col("h.root")) & _reachable("e", "h"))
                     .select(F.col("h.key").alias("a"), F.col("e.key").alias("b")))
        else:
            # Each pair is sought by its smaller set, only in the blocks that its entry's position leaves within reach.
            e = F.struct("root", "key", "n", "at")
            open_lists = entries.join(heads.select("token"), "token")
            largest = F.least(F.floor(100 * F.col("n") / PERCENT), _largest_partner(F.col("n"), F.col("at")))
            probes = (open_lists.filter(largest >= F.col("n"))
                      .select("token", F.explode(F.sequence(_block(F.col("n")), _block(largest))).alias("block"), e.alias("p")))
            pairs = (open_lists.select("token", _block(F.col("n")).alias("block"), e.alias("e")).join(probes, ["token", "block"])
                     .filter((F.struct("p.n", "p.key") < F.struct("e.n", "e.key")) & (F.col("e.root") != F.col("p.root")) & _reachable("e", "p"))
                     .select(F.col("p.key").alias("a"), F.col("e.key").alias("b")))
        found = checkpointed(_linked(pairs, sets))
        if turn and found.isEmpty():
            if turn < HEADS:
                continue
            break
        links = found if links is None else links.union(found)
        groups = components(links)
    return groups


def _grouped(docs: DataFrame) -> DataFrame:
    """doc_id, ``copy`` (the text's hash), n_shingles and ``root``, the group, of every row; null for texts without words."""
    signed = checkpointed(texts(docs).select("doc_id", F.xxhash64("text").alias("copy"), shingle_set(F.col("text"), "none").alias("s"))
                          .select("doc_id", "copy", "s.key", F.col("s.n").cast("bigint").alias("n_shingles")))
    groups = similar_sets(docs)
    return (signed.join(groups, F.col("key") == F.col("node"), "left")
            .select("doc_id", "copy", "n_shingles", F.coalesce("root", "key").alias("root")))


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach from the row.  Letters A-Z
    count as lower case.  A text without words, or null, has no shingles and is linked
    with nothing; repeated rows are linked with each other and returned as often; an
    empty table gives no rows; other columns are ignored.
    """
    rows = _grouped(docs)
    least = rows.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with one document left of each group, the one with the smallest doc_id.

    Documents without words stay; of rows with equal doc_id and text one stays.
    """
    rows, one = _grouped(docs), F.struct("doc_id", "copy")
    kept = (rows.filter("root is not null").groupBy("root").agg(F.min(one).alias("one")).select("one")
            .union(rows.filter("root is null").select(one).distinct()).select(F.col("one.doc_id").alias("k"), F.col("one.copy").alias("c")))
    copy = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    found = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", copy.alias("copy"))
    return (found.join(kept, F.col("doc_id").eqNullSafe(F.col("k")) & (F.col("copy") == F.col("c")), "left_semi")
            .dropDuplicates(["doc_id", "copy"]).select("row.*"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among the landed documents."""
    return near_copy_groups(landed_documents(spark, data_dir))
