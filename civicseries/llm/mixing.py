"""Mixing sources to target weights over output shards.

Every source is cut into blocks of documents by hash.  The blocks a source owes the
mix are split over the shards by a tree of multivariate hypergeometric draws, which
keeps every total exact; the shards then take disjoint blocks in random order and are
shuffled within.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicseries.llm.text import words
from civicseries.session import table


def targets(sizes: list[float], weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> list[float]:
    """Words each source owes a mix of ``share`` times all words.

    Sources weigh ``weights`` in turn.  None exceeds ``most`` times its size; the excess
    is shared again among the others by weight.
    """
    weight = {k: weights[k % len(weights)] for k in range(len(sizes))}
    out, free, left = [0.0] * len(sizes), set(weight), share * sum(sizes)
    while free:
        unit = left / sum(weight[k] for k in free)
        full = {k for k in free if unit * weight[k] > most * sizes[k]}
        for k in full or free:
            out[k] = most * sizes[k] if full else unit * weight[k]
        left -= sum(out[k] for k in sorted(full))
        free = free - full if full else set()
    return out


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> list[np.ndarray]:
    """Blocks of each source for each shard; the shards' totals differ by the tree's rounding only."""
    if shards == 1:
        return [quotas]
    half = shards // 2
    left = rng.multivariate_hypergeometric(quotas, round(int(quotas.sum()) * half / shards), method="marginals")
    return split_quotas(left, half, rng) + split_quotas(quotas - left, shards - half, rng)


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
             shards: int = 64, blocks: int = 1024, seed: int = 17) -> DataFrame:
    """``docs`` with ``mix``: size, source_size, target and the shards that take the document.

    ``docs`` has doc_id, text and source.  A document's size is its number of words.
    Whole passes over a source are taken first; for the rest, blocks in random order are
    taken while they fit, so a source stays within its target by less than the smallest
    block left over.  A document is taken ``most`` times at most, rounded up.  The driver
    sees one number per source and block: sources are configured collections, ``blocks``
    bounds the rest.

    A null source is a source of its own, the last by name; null texts have no words and
    a source without words owes nothing.  Equal rows fall into one block.  Without
    documents there are no rows.  Columns of ``docs`` are kept; one named ``mix`` is replaced.
    """
    size = F.size(words(F.col("text"))).cast("bigint")
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(blocks)).cast("int")
    sums = (docs.select("source", block.alias("block"), size.alias("size"))
            .groupBy("source", "block").agg(F.sum("size").alias("size")).collect())
    held: dict[str | None, list[tuple[int, int]]] = {}
    for row in sorted(sums, key=lambda r: (r["source"] is None, r["source"] or "", r["block"])):
        held.setdefault(row["source"], []).append((row["block"], row["size"]))
    sizes = [sum(n for _, n in b) for b in held.values()]
    owed, rng, taken = targets(sizes, weights, share, most), np.random.default_rng(seed), []
    for parts, total, target in zip(held.values(), sizes, owed):
        whole = int(target // total) if total else 0
        order = [parts[k] for k in rng.permutation(len(parts))]
        rest, more = target - whole * total, []
        for number, n in order:
            if 0 < n <= rest:
                more.append(number)
                rest -= n
        taken.append([number for _ in range(whole) for number, _ in order] + more)
    dealt: dict[tuple[int, int], list[int]] = {}
    at = [0] * len(taken)
    for shard, quota in enumerate(split_quotas(np.array([len(t) for t in taken], dtype=np.int64), shards, rng) if taken else ()):
        for k, n in enumerate(quota):
            for number in taken[k][at[k]:at[k] + n]:
                dealt.setdefault((k, number), []).append(shard)
            at[k] += int(n)
    rows = [(source, number, total, target, dealt.get((k, number), []))
            for k, (source, total, target) in enumerate(zip(held, sizes, owed)) for number, _ in held[source]]
    plan = docs.sparkSession.createDataFrame(
        rows, "m_source string, m_block int, source_size bigint, target double, shards array<int>").select(
        "m_source", "m_block", F.struct("source_size", "target", "shards").alias("m_plan"))
    docs = docs.drop("mix")
    # As many rows as sources times blocks at most.
    return (docs.join(F.broadcast(plan), docs["source"].eqNullSafe(plan["m_source"]) & (block == plan["m_block"]))
            .select(*(docs[c] for c in docs.columns), F.struct(
                size.alias("size"), *(plan["m_plan"][c].alias(c) for c in ("source_size", "target", "shards"))).alias("mix")))


def mixed(docs: DataFrame, seed: int = 17, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as often as they are taken, in shard order and shuffled within.

    Options are those of ``mix_plan``.  Documents that no shard takes are left out.
    """
    taken = mix_plan(docs, seed=seed, **options)
    columns = [c for c in taken.columns if c != "mix"]
    copies = taken.select(F.struct(*columns).alias("row"), F.posexplode("mix.shards").alias("copy", "shard"))
    return (copies.withColumn("draw", F.xxhash64(F.lit(seed), "row.doc_id", "copy"))
            .repartitionByRange("shard", "draw").sortWithinPartitions("shard", "draw").select("row.*"))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix takes of every landed document: size, its source's size and target, and the words taken."""
    plan = mix_plan(table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return plan.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                       (F.size("mix.shards") * F.col("mix.size")).alias("taken"))
