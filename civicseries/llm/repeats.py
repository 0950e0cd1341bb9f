"""Removal of long byte strings that occur elsewhere in a corpus.

A string of ``SPAN`` bytes always holds an anchor: the gram with the least hash among
its own.  Strings can only be equal around equal anchors, so the suffixes to sort are
those at anchors that occur twice.  Anchors whose whole surroundings recur are settled by
counting; the rest, at the edges of repeated passages, are sorted by what follows and by
what precedes them (deep-shallow sorting), which tells how far each reaches together with another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicseries.llm.suffix_sort import sort_suffixes
from civicseries.llm.text import landed_documents, texts
from civicseries.session import checkpointed

SPAN, GRAM = 200, 64
#: Strings that hold one anchor start at most this far before it.
REACH = SPAN - GRAM
#: Anchors with one key that are sorted together; larger groups are split by longer keys.
TOGETHER = 20_000
#: Above this size a group is compared by classes of equal prefixes instead of pair by pair.
PAIRWISE = 64

FACTOR = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(FACTOR), -1, 2**64))
BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(n: int, held: list[np.ndarray] = []) -> list[np.ndarray]:
    """Powers of FACTOR and of its inverse up to the ``n``-th at least, kept between calls."""
    if not held or len(held[0]) <= n:
        steps = np.full((2, max(n, 1 << 14) + 1), [[FACTOR], [BACK]], dtype=np.uint64)
        steps[:, 0] = 1
        held[:] = np.cumprod(steps, axis=1)
    return held


def _slide(x: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) of every ``width`` neighbours, in linear time."""
    worst = np.uint64(2**64 - 1 if best is np.minimum else 0)
    blocks = np.concatenate([x, np.full(-len(x) % width, worst, dtype=np.uint64)]).reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    behind = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - width + 1
    return best(behind[:n], ahead[width - 1:width - 1 + n])


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions, gram hashes and hashes of the surroundings (REACH before to SPAN after) of a text's anchors."""
    n = len(data)
    if n < SPAN:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.uint64)
    powers, inverse = _powers(n)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE[np.frombuffer(data, dtype=np.uint8)] * powers[:n])])

    def stirred(start, end):
        x = (sums[end] - sums[start]) * inverse[start]
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(29))

    at = np.arange(n - GRAM + 1)
    grams = stirred(at, at + GRAM)
    least = _slide(grams, REACH + 1, np.minimum)
    around = np.concatenate([np.zeros(REACH, dtype=np.uint64), least, np.zeros(REACH, dtype=np.uint64)])
    chosen = np.flatnonzero(_slide(around, REACH + 1, np.maximum) == grams)
    start, end = np.maximum(chosen - REACH, 0), np.minimum(chosen + SPAN, n)
    # Texts cut short by their ends differ from longer surroundings by the distances.
    size = (chosen - start).astype(np.uint64) * np.uint64(1000) + (end - chosen).astype(np.uint64)
    return chosen, grams[chosen], stirred(start, end) + size * FACTOR


def reaches(before: list[bytes], after: list[bytes], wide: int) -> list[list[tuple[int, int]]]:
    """How far each member of a group is repeated by another one.

    The members have a key in common; ``before`` (read backwards) and ``after`` it they
    have ``wide`` bytes at most.  A member is repeated with t bytes before the key when
    another agrees with it on those and on ``wide - t`` bytes after it.  Returns the
    ranges (first, last) of such t per member.
    """
    m = len(before)
    (front, front_common), (back, back_common) = sort_suffixes(before), sort_suffixes(after)
    found: list[list[tuple[int, int]]] = [[] for _ in range(m)]
    if m <= PAIRWISE:
        shared: dict[tuple[int, int], int] = {}
        for k, i in enumerate(front):
            least = wide
            for h in range(k - 1, -1, -1):
                least = min(least, front_common[h + 1])
                shared[i, front[h]] = shared[front[h], i] = least
        for k, i in enumerate(back):
            least = wide
            for h in range(k - 1, -1, -1):
                least = min(least, back_common[h + 1])
                if shared[i, back[h]] + least >= wide:
                    for one in (i, back[h]):
                        found[one].append((wide - least, shared[i, back[h]]))
        return found
    hit = np.zeros((m, wide + 2), dtype=np.int8)
    sizes = np.array([list(map(len, before)), list(map(len, after))])
    ranks = np.empty((2, m), dtype=np.int64)
    for t in range(wide + 1):
        for side, order, lengths, depth in ((0, front, front_common, t), (1, back, back_common, wide - t)):
            ranks[side, order] = np.cumsum(np.asarray(lengths) < depth)
        whole = (sizes[0] >= t) & (sizes[1] >= wide - t)
        _, where, count = np.unique((ranks[0] * (2 * m + 2) + ranks[1])[whole], return_inverse=True, return_counts=True)
        hit[whole, t] = count[where] > 1
    edges = np.diff(np.pad(hit, ((0, 0), (1, 0))), axis=1)
    for i, first, last in zip(np.nonzero(edges == 1)[0], np.nonzero(edges == 1)[1], np.nonzero(edges == -1)[1]):
        found[i].append((int(first), int(last) - 1))
    return found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def _edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Bytes around each anchor that are repeated, for groups that arrive in a row.

    A row has the anchor's ``around``, its place ``at`` in ``bytes`` and the range ``low``
    to ``high`` of starts before it that are asked for.
    """
    rows = (r for b in batches for r in b.itertuples(index=False))
    out: list[tuple[int, int, int]] = []
    for _, group in groupby(rows, key=lambda r: r.key):
        group = [next(same) for _, same in groupby(group, key=lambda r: r.around)]
        if len(group) < 2:
            continue
        low, high = group[0].low, group[0].high
        before = [r.bytes[max(r.at - high, 0):max(r.at - low, 0)][::-1] for r in group]
        after = [r.bytes[r.at - high + SPAN:r.at - low + SPAN] for r in group]
        for r, found in zip(group, reaches(before, after, high - low)):
            out += [(r.around, a, b) for a, b in _merged([(-low - last, SPAN - low - first) for first, last in found])]
        if len(out) > 20_000:
            yield pd.DataFrame(out, columns=["around", "start", "end"])
            out = []
    yield pd.DataFrame(out, columns=["around", "start", "end"])


def _split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Halves the starts asked of the groups in ``rows``, all larger than TOGETHER, until none is.

    All strings from one half of the starts have more bytes in common than the group's
    key, which becomes the new key.  Rows whose text begins or ends before those bytes do
    hold no such string and leave the half.  Groups asked for one start only are settled
    by their key: they are returned apart.
    """
    done, settled = [], []
    while True:
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        same = F.substring("bytes", F.col("at") - F.col("low") + 1, SPAN - F.col("high") + F.col("low"))
        rows = (rows.withColumn("h", F.explode(F.array(F.struct("low", middle.alias("high")), F.struct((middle + 1).alias("low"), "high"))))
                .select("around", "at", "bytes", "h.low", "h.high").filter("at >= low and low <= high")
                .filter(F.length("bytes") >= F.col("at") - F.col("high") + SPAN)
                .withColumn("key", F.xxhash64(same, "low", "high")))
        rows = checkpointed(rows)
        large = rows.groupBy("key").count().filter(F.col("count") > TOGETHER).select("key")
        done.append(rows.join(large, "key", "left_anti"))
        rows = rows.join(large, "key")
        settled.append(rows.filter("low = high").select(
            "around", (-F.col("low")).alias("start"), (SPAN - F.col("low")).alias("end")))
        rows = rows.filter("low < high")
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, done), reduce(DataFrame.union, settled)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(key, spans) per text with repeated bytes: ``key`` is the text's xxhash64, spans are (start, end) in bytes.

    A text is repeated against other texts and itself here, not against its own copies.
    """
    keyed = texts(docs).select("doc_id", "text", F.xxhash64("text").alias("key"))
    kind = keyed.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            at, grams, around = zip(*(anchors(t.encode()) for t in b["text"])) if len(b) else ([np.empty(0)],) * 3
            own = b[["doc_id", "key"]].take(np.repeat(np.arange(len(b)), [len(a) for a in at][:len(b)])).reset_index(drop=True)
            yield own.assign(gram=np.concatenate(grams).view(np.int64), around=np.concatenate(around).view(np.int64), at=np.concatenate(at))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for text, places in zip(b["text"], b["places"]):
                data = text.encode()
                for p in places:
                    start = max(p["at"] - REACH, 0)
                    rows.append((p["gram"], p["around"], p["at"] - start, data[start:p["at"] + SPAN], 0, REACH, p["several"]))
            yield pd.DataFrame(rows, columns=["key", "around", "at", "bytes", "low", "high", "several"])

    found = keyed.filter(F.octet_length("text") >= SPAN).mapInPandas(
        find, f"doc_id {kind}, key bigint, gram bigint, around bigint, at int")
    place = F.struct("key", "at")
    kinds = (found.groupBy("gram", "around").agg(F.min(F.struct(place.alias("p"), "doc_id")).alias("one"), F.max(place).alias("other"))
             .select("gram", "around", "one.p.key", "one.p.at", "one.doc_id", (F.col("one.p") != F.col("other")).alias("again")))
    several = kinds.groupBy("gram").agg(F.count("*").alias("several")).filter("several > 1")
    kinds = checkpointed(kinds.join(several, "gram", "left").filter("again or several is not null"))
    # The first document with a text stands for all of its copies.
    wanted = (kinds.filter("several is not null").groupBy("key", F.col("doc_id").alias("first"))
              .agg(F.collect_list(F.struct("gram", "around", "at", "several")).alias("places")))
    rows = (keyed.join(wanted, (keyed["key"] == wanted["key"]) & F.col("doc_id").eqNullSafe(F.col("first"))).select("text", "places")
            .mapInPandas(cut, "key bigint, around bigint, at int, bytes binary, low int, high int, several bigint"))
    covered = kinds.filter("again").select("around", F.lit(-REACH).alias("start"), F.lit(SPAN).alias("end"))
    if not kinds.filter(F.col("several") > TOGETHER).isEmpty():
        parts, settled = _split(rows.filter(F.col("several") > TOGETHER).drop("several").dropDuplicates(["key", "around"]))
        rows = rows.filter(F.col("several") <= TOGETHER).drop("several").unionByName(parts)
        covered = covered.union(settled)
    edges = (rows.drop("several").repartition("key").sortWithinPartitions("key", "around")
             .mapInPandas(_edges, "around bigint, start int, end int"))
    return (found.join(checkpointed(covered.union(edges)), "around").groupBy("key")
            .agg(F.collect_set(F.struct((F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"))).alias("spans")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, spans (removed runs, in bytes) and ``kept`` (the bytes left) of every row.

    Removes each byte of the UTF-8 text that is covered by a string of 200 bytes which also
    starts anywhere else in the table, in the same text too; strings never cross texts.  A
    text that occurs twice thus goes whole, repeated rows included.  Null and short texts
    lose nothing; an empty table gives no rows; other columns are ignored.  Strings are
    compared by 64-bit hashes before they are sorted.
    """
    slim = texts(docs).select("doc_id", "text", F.xxhash64("text").alias("key"))
    copies = slim.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key", F.lit(True).alias("copied"))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for doc_id, text, spans, copied in zip(b["doc_id"], b["text"], b["spans"], b["copied"]):
                data = text.encode()
                if copied is True and len(data) >= SPAN:
                    gone = [(0, len(data))]
                else:
                    gone = _merged([(max(s["start"], 0), min(s["end"], len(data))) for s in (spans if spans is not None else ())])
                ends = [0, *(x for s in gone for x in s), len(data)]
                rows.append((doc_id, len(data), [{"start": a, "end": z} for a, z in gone],
                             b"".join(data[a:z] for a, z in zip(ends[::2], ends[1::2]))))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"])

    kind = slim.schema["doc_id"].dataType.simpleString()
    marks = repeated_spans(docs).join(copies, "key", "full")
    return slim.join(marks, "key", "left").mapInPandas(
        remove, f"doc_id {kind}, n_bytes bigint, spans array<struct<start:int,end:int>>, kept binary")


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated strings takes from every landed document."""
    done = without_repeats(landed_documents(spark, data_dir))
    return done.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("bigint").alias("n_removed"),
                       F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
