"""Approximate nearest neighbours by cosine, on a neighbour graph.

NN-descent builds the graph: starting from rough neighbours, vectors that share a
neighbour are compared with each other, and everyone keeps the best, in a few rounds
of Spark joins.  Queries walk the graph greedily from their own vector, and go on more
widely until a sample of them has found its true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from civicseries.llm.text import prepare
from civicseries.session import checkpointed, table

#: At the start, vectors are compared with each other in chunks of each of several orders,
#: those of random hyperplanes' signs.
CHUNK, ORDERS, PLANES = 1024, 8, 24
#: The graph is done when a round changes at most this share of its edges.
FEW = 0.1
#: Queries whose true neighbours are looked up in the whole table, and the share of them to be found.
SAMPLE, RECALL = 256, 0.95
#: How many of the vectors met a walk asks for their neighbours at first.
WIDTH = 128
#: Cosines of rounded directions that differ by less count as equal.
ROUNDING = 1e-4

EDGE = "struct<near:double,tie:long,other:long>"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) with one row per id: non-zero vectors of finite numbers, short ones with zeros at their end.

    Of several vectors with one id the smallest counts; a null id takes no part.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
        & F.exists("vector", lambda x: x != 0))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    zero = F.lit(0.0).cast(rows.schema["vector"].dataType.elementType)
    padded = F.concat("vector", F.array_repeat(zero, F.lit(longest) - F.size("vector")))
    return rows.withColumn("vector", padded).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_numpy()).astype(np.float64)


@F.pandas_udf(DoubleType())
def cosine(a: pd.Series, b: pd.Series) -> pd.Series:
    """Cosine of two arrays of numbers in double precision; scaled first, so that extreme lengths do not overflow."""
    if not len(a):
        return pd.Series([], dtype=float)
    x, y = (m / np.abs(m).max(axis=1, keepdims=True) for m in (_matrix(a), _matrix(b)))
    return pd.Series((x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)))


@F.pandas_udf(BinaryType())
def direction(vectors: pd.Series) -> pd.Series:
    """Unit vectors in half precision: enough to find neighbours, and small to send."""
    m = _matrix(vectors) if len(vectors) else np.empty((0, 1))
    m = m / np.abs(m).max(axis=1, keepdims=True)
    return pd.Series([x.tobytes() for x in (m / np.linalg.norm(m, axis=1, keepdims=True)).astype(np.float16)], dtype=object)


def _unpacked(directions: pa.Array) -> np.ndarray:
    """A matrix of directions, exact, so that equal pairs get equal cosines."""
    if not len(directions):
        return np.empty((0, 1))
    return np.frombuffer(b"".join(directions.to_pylist()), dtype=np.float16).reshape(len(directions), -1).astype(np.float64)


def _edges(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], first: str = "node") -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, int), np.empty(0, int), np.empty(0)]
    return pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(np.round(columns[2], 9))],
                           names=[first, "other", "near"])


def _best(ids: np.ndarray, m: np.ndarray, keep: int, floors: np.ndarray | float = -2.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, other, near): the ``keep`` nearest others of each vector of a group, if nearer than its floor."""
    near = m @ m.T
    np.fill_diagonal(near, -3)
    keep = min(keep, len(ids) - 1)
    top = np.argpartition(-near, keep - 1, axis=1)[:, :keep] if keep > 0 else np.empty((len(ids), 0), dtype=int)
    near = np.take_along_axis(near, top, axis=1)
    row, k = np.nonzero(near > np.reshape(floors, (-1, 1)))
    return ids[row], ids[top[row, k]], near[row, k]


def _improved(graph: DataFrame, found: DataFrame, degree: int) -> DataFrame:
    """The graph with the nearest of its edges and the found ones (node, other, near), and how many are new.

    Ties go by a hash of the pair, so that vectors alike do not all name the same few.
    """
    tie = F.xxhash64(F.least("node", "other"), F.greatest("node", "other"))
    edges = found.select("node", F.struct("near", tie.alias("tie"), "other").cast(EDGE).alias("edge")).union(
        graph.select("node", F.explode("edges")))
    rows = graph.select("node", "direction", "edges", F.lit(None).cast(EDGE).alias("edge")).union(
        edges.select("node", F.lit(None).cast("binary"), F.lit(None).cast(f"array<{EDGE}>"), "edge"))
    grouped = rows.groupBy("node").agg(F.first("direction", True).alias("direction"), F.first("edges", True).alias("old"),
                                       F.collect_set("edge").alias("new"))
    best = grouped.withColumn("edges", F.slice(F.sort_array("new", asc=False), 1, degree))
    return checkpointed(best.select("node", "direction", "edges", F.size(F.array_except("edges", "old")).alias("fresh")))


def _groups(graph: DataFrame, degree: int) -> DataFrame:
    """For every vector the nearest of those that it names and that name it, as parallel arrays."""
    named = graph.select("node", F.inline("edges"))
    both = named.select("node", "other", "near", "tie").union(named.select("other", "node", "near", "tie"))
    nearest_first = Window.partitionBy("node").orderBy(F.desc("near"), "tie")
    members = (both.withColumn("k", F.row_number().over(nearest_first)).filter(F.col("k") <= 3 * degree)
               .select(F.col("node").alias("centre"), F.col("other").alias("node")).distinct())
    # Only what is nearer than a vector's last neighbour can change its edges.
    floor = F.when(F.size("edges") < degree, -2.0).otherwise(F.element_at("edges", -1)["near"])
    return (members.join(graph.select("node", "direction", floor.alias("floor")), "node").groupBy("centre")
            .agg(F.collect_list(F.struct("node", "direction", "floor")).alias("g"))
            .select("centre", F.col("g.node").alias("nodes"), F.col("g.direction").alias("directions"), F.col("g.floor").alias("floors")))


def neighbour_graph(nodes: DataFrame, degree: int = 24) -> DataFrame:
    """(node, direction, edges) with up to ``degree`` near vectors for every row of ``nodes`` (node, direction)."""

    def codes(directions: pd.Series) -> pd.Series:
        m = _unpacked(pa.array(directions, pa.binary()))
        planes = np.random.default_rng(1).standard_normal((ORDERS, m.shape[1], PLANES))
        return pd.Series(list(((m @ planes > 0) @ (1 << np.arange(PLANES))).T.astype(np.int32)), dtype=object)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for b in batches:
            held = pa.Table.from_batches([b] if held is None else [*held.to_batches(), b])
            while held.num_rows >= 2 * CHUNK:
                yield compared(held.slice(0, CHUNK))
                held = held.slice(CHUNK)
        if held is not None:
            yield compared(held)

    def compared(part: pa.Table) -> pa.RecordBatch:
        order, ids, m = part["order"].to_numpy(), part["node"].to_numpy(), _unpacked(part["direction"].combine_chunks())
        return _edges([_best(ids[order == o], m[order == o], degree) for o in np.unique(order)])

    def descended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ends = np.cumsum(pa.compute.list_value_length(b["nodes"]).to_numpy())
            ids, m, floors = b["nodes"].flatten().to_numpy(), _unpacked(b["directions"].flatten()), b["floors"].flatten().to_numpy()
            yield _edges([_best(ids[i:j], m[i:j], degree, floors[i:j]) for i, j in zip([0, *ends], ends)])

    schema = "node long, other long, near double"
    count = nodes.count()
    coded = nodes.select("node", "direction", F.posexplode(F.pandas_udf(codes, "array<int>")("direction")).alias("order", "code"))
    # Enough rows in a partition for whole chunks.
    found = (coded.repartitionByRange(max(ORDERS * count // (8 * CHUNK), 1), "order", "code", "node")
             .sortWithinPartitions("order", "code", "node").mapInArrow(chunks, schema))
    graph = _improved(nodes.withColumn("edges", F.array().cast(f"array<{EDGE}>")), found, degree)
    while True:
        graph = _improved(graph, _groups(graph, degree).mapInArrow(descended, schema), degree)
        fresh, edges = graph.agg(F.sum("fresh"), F.sum(F.size("edges"))).first()
        if not fresh or fresh <= FEW * edges:
            return graph


def true_distances(queries: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """(query, least): the cosine of the ``k``-th nearest other vector of a few queries, by comparing them with all."""
    sample = queries.select("node", "direction").toArrow()
    ids, asked = sample["node"].to_numpy(), _unpacked(sample["direction"].combine_chunks())

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows and len(ids):
                others = b["node"].to_numpy()
                near = asked @ _unpacked(b["direction"]).T
                near[ids[:, None] == others] = -3
                top = np.argsort(-near, axis=1)[:, :k]
                row, at = np.nonzero(np.take_along_axis(near, top, axis=1) > -3)
                yield _edges([(ids[row], others[top[row, at]], near[row, top[row, at]])], "query")

    best = Window.partitionBy("query").orderBy(F.desc("near"), "other")
    return (nodes.mapInArrow(compared, "query long, other long, near double").withColumn("k", F.row_number().over(best))
            .filter(F.col("k") <= k).groupBy("query").agg(F.min("near").alias("least"), F.count("*").alias("wanted")))


def graph_search(queries: DataFrame, graph: DataFrame, degree: int, k: int) -> DataFrame:
    """(query, others): vectors met by a greedy walk from each of ``queries`` (node, direction), nearest first.

    In every step the nearest ``width`` vectors met so far are asked for their neighbours,
    each once, until no walk finds a nearer one.  If a sample of the queries then lacks
    true neighbours, all walks go on from there at twice the width.
    """
    nodes = graph.select("node", "direction")
    adjacent = checkpointed(_groups(graph, degree).select(F.col("centre").alias("node"), "nodes", "directions").repartition("node"))
    truth = checkpointed(true_distances(queries.orderBy(F.xxhash64("node"), "node").limit(SAMPLE), nodes, k))
    wanted = truth.agg(F.sum("wanted")).first()[0] or 0
    most, width = nodes.count(), WIDTH

    def looked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ends = np.cumsum(pa.compute.list_value_length(b["nodes"]).to_numpy())
            ids, m, asked = b["nodes"].flatten().to_numpy(), _unpacked(b["directions"].flatten()), _unpacked(b["asked"])
            found = []
            for query, one, floor, i, j in zip(b["query"].to_pylist(), asked, b["floor"].to_pylist(), [0, *ends], ends):
                near = m[i:j] @ one
                new = (near > floor) & (ids[i:j] != query)
                found.append((np.full(new.sum(), query), ids[i:j][new], near[new]))
            yield _edges(found, "query")

    def merged(met: DataFrame) -> DataFrame:
        """One row per query: what it has met (near, other), the nearest 2 * ``width`` of them, and which of these to ask next."""
        rows = met.groupBy("query").agg(F.first("asked", True).alias("asked"), F.first("done", True).alias("done"),
                                        F.slice(F.sort_array(F.collect_set("met"), asc=False), 1, 2 * width).alias("met"))
        ahead = F.array_except(F.slice("met", 1, width)["other"], "done")
        return checkpointed(rows.select("query", "asked", "met", "done", ahead.alias("open")))

    pair = "struct<near:double,other:long>"
    start = F.array(F.struct(F.lit(1.0).alias("near"), F.col("node").alias("other"))).cast(f"array<{pair}>")
    state = queries.select(F.col("node").alias("query"), F.col("direction").alias("asked"), start.alias("met"),
                           F.array().cast("array<long>").alias("done"), F.array("node").alias("open"))
    while True:
        while not state.filter(F.size("open") > 0).isEmpty():
            floor = F.when(F.size("met") < 2 * width, -2.0).otherwise(F.element_at("met", -1)["near"])
            found = (state.select("query", "asked", floor.alias("floor"), F.explode("open").alias("node"))
                     .join(adjacent, "node").select("query", "asked", "floor", "nodes", "directions")
                     .mapInArrow(looked, "query long, other long, near double"))
            met = state.select("query", F.explode("met").alias("met")).union(found.select("query", F.struct("near", "other").cast(pair)))
            state = merged(state.select("query", "asked", F.concat("done", "open").alias("done"), F.lit(None).cast(pair).alias("met"))
                           .union(met.select("query", F.lit(None).cast("binary"), F.lit(None).cast("array<long>"), "met")))
        # Neighbours count by their cosine, as any of several equally near ones will do.
        hits = F.size(F.filter("met", lambda x: (x["other"] != F.col("query")) & (x["near"] >= F.col("least") - ROUNDING)))
        found = state.join(truth, "query").agg(F.sum(F.least(hits, F.col("wanted")))).first()[0] or 0
        if found >= RECALL * wanted or width >= most:
            return state.select("query", F.col("met")["other"].alias("others"))
        width *= 2
        state = state.withColumn("open", F.array_except(F.slice("met", 1, width)["other"], "done"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, degree: int = 24) -> DataFrame:
    """The ``k`` nearest other vectors found for each query, of a table (vec_id, embedding).

    ``is_query`` picks the queries by vec_id.  Returns query_id, rank from 1, vec_id and
    score (the cosine in double precision), equal scores by vec_id.  Equal vectors share a
    node of the graph, so masses of copies cost nothing.  Vectors that are null, zero or hold
    null or non-finite components take no part; shorter ones count as ending in zeros;
    repeated rows count once; where there are fewer than ``k`` others, all are returned;
    other columns are ignored.
    """
    rows = checkpointed(usable_vectors(vectors))
    # A vector's k + 1 first ids suffice, as all have one score and one may be the query's own.
    first = Window.partitionBy("vector").orderBy("vec_id")
    nodes = checkpointed(rows.withColumn("m", F.row_number().over(first)).filter(F.col("m") <= k + 1).groupBy("vector")
                         .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                         .select(F.col("ids")[0].alias("node"), "ids", "vector", direction("vector").alias("direction")))
    graph = neighbour_graph(nodes.select("node", "direction"), degree)
    queries = checkpointed(rows.filter(is_query).join(nodes.select("vector", "node"), "vector").select("vec_id", "node"))
    asked = checkpointed(nodes.join(queries.select("node").distinct(), "node"))
    # Directions are rounded, so more than k are measured exactly.
    met = graph_search(asked.select("node", "direction"), graph, degree, k).select(
        "query", F.explode(F.slice("others", 1, 4 * (k + 1))).alias("node"))
    scored = (met.join(nodes.select("node", "ids", "vector"), "node")
              .join(asked.select(F.col("node").alias("query"), F.col("vector").alias("own")), "query")
              .select("query", F.explode("ids").alias("vec_id"), cosine("own", "vector").alias("score")))
    order = F.struct((-F.col("score")).alias("score"), "vec_id")
    best = scored.groupBy("query").agg(F.slice(F.sort_array(F.collect_list(order)), 1, k + 1).alias("best"))
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (queries.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")).join(best, "query")
            .select("query_id", F.posexplode(others).alias("at", "b"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "b.vec_id", (-F.col("b.score")).alias("score")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    prepare(spark)
    return nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
