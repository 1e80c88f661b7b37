"""Split a corpus into shards of nearly equal bytes that never separate equal texts.

Equal texts form an atomic group. Groups are ordered by the hash of their text
and each shard takes a contiguous run of them. The largest shard is made as
small as possible: a binary search finds the least capacity with which greedy
filling needs no more than the wanted number of shards.

The group sizes stay in Spark. The search runs over a histogram of hash ranges
and splits only the ranges in which a cut may fall, so the driver sees a few
thousand numbers per pass, whatever the size of the corpus, and the answer is
that of a search over all single groups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowyard.llm.common import numbered, staged

#: Hash bits of the first histogram, and those added when a range is split.
FIRST_BITS, MORE_BITS = 12, 6
#: Bytes that each document costs besides its text.
OVERHEAD = 8


@dataclass
class Ranges:
    """Hash ranges in order: first hash, hash bits fixed, bytes, largest group and whether several groups lie within."""
    first: np.ndarray
    bits: np.ndarray
    size: np.ndarray
    largest: np.ndarray
    several: np.ndarray


def _summary(groups: DataFrame, bits: int) -> list[tuple]:
    prefix = F.shiftright("hash", 64 - bits)
    rows = (groups.groupBy(prefix.alias("prefix"))
            .agg(F.sum("size").alias("size"), F.max("size").alias("largest"), F.count("*").alias("n")).collect())
    return [(r.prefix << (64 - bits), bits, int(r.size), int(r.largest), r.n > 1) for r in rows]


def _ranges(rows: list[tuple]) -> Ranges:
    return Ranges(*(np.array(x, dtype=kind) for x, kind in
                    zip(zip(*sorted(rows)), (np.int64, np.int64, np.int64, np.int64, bool), strict=True)))


def _fill(r: Ranges, ends: np.ndarray, capacity: int, shards: int, anywhere: bool) -> list[int]:
    """Byte positions at which greedily filled shards end.

    ``anywhere`` lets a shard end at any byte of a range with several groups,
    which can only help; otherwise shards end between ranges, which can only hurt.
    """
    at, cuts = 0, []
    for _ in range(shards):
        i = int(np.searchsorted(ends, at + capacity, "right"))
        stop = int(ends[i - 1]) if i else 0
        if anywhere and i < len(ends) and r.several[i]:
            stop = max(stop, at + capacity)
        at = max(at, stop)
        cuts.append(at)
    return cuts


def _least_capacity(r: Ranges, ends: np.ndarray, shards: int, anywhere: bool) -> int:
    total = int(ends[-1])
    low, high = max(int(r.largest.max()), -(-total // shards)), total
    while low < high:
        middle = (low + high) // 2
        if _fill(r, ends, middle, shards, anywhere)[-1] >= total:
            high = middle
        else:
            low = middle + 1
    return low


def minimax_cuts(groups: DataFrame, shards: int) -> list[int]:
    """First hashes of the second and later shards, for the smallest possible largest shard.

    ``groups`` has a row per atomic group: ``hash`` (long, unique) and ``size``
    (long, above zero). Fewer cuts come back where fewer shards suffice.
    """
    rows = _summary(groups, FIRST_BITS)
    if not rows or shards < 2:
        return []
    while True:
        r = _ranges(rows)
        ends = np.cumsum(r.size)
        low, high = (_least_capacity(r, ends, shards, anywhere) for anywhere in (True, False))
        cuts = _fill(r, ends, high, shards, False)
        if low == high:
            break
        # A cut of the best split lies between these two, so only the ranges between them are split further.
        inner = zip(_fill(r, ends, low, shards, False), _fill(r, ends, high, shards, True), strict=True)
        starts, split = ends - r.size, np.zeros(len(ends), bool)
        for a, b in inner:
            split |= r.several & (starts < b) & (ends > a)
        rows = [x for x, s in zip(sorted(rows), split.tolist(), strict=True) if not s]
        for bits in np.unique(r.bits[split]).tolist():
            chosen = (r.first[split & (r.bits == bits)] >> (64 - bits)).tolist()
            within = groups.filter(F.shiftright("hash", 64 - bits).isin(chosen))
            rows += _summary(within, min(64, bits + MORE_BITS))
    at = np.searchsorted(ends, [c for c in dict.fromkeys(cuts) if c < ends[-1]], "right")
    return r.first[at].tolist()


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every row of ``docs`` in a shard from 0 to ``shards`` - 1.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus 8; null counts as
    no bytes), ``text_crc32``, ``shard`` and ``slot``, the row's gapless place in
    its shard. Equal texts, null among them, share a shard. A group of copies
    that alone fills an even share gets a shard for itself; the other groups are
    cut over the remaining ones. With few distinct texts some shards stay empty.
    Repeated rows keep their own slots, other columns are ignored, and an empty
    table gives no rows.
    """
    text = F.col(text_col).cast("string")
    rows = staged(docs.select(
        F.col(id_col).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("crc"), F.xxhash64(text).alias("hash")), "shard-sizes")
    groups = staged(rows.groupBy("hash").agg(F.sum("size").alias("size")), "shard-groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    giants: list[int] = []
    while len(giants) < shards - 1:
        # At most as many groups as shards are left can fill an even share.
        more = groups.filter((F.col("size") * (shards - len(giants)) >= total) & ~F.col("hash").isin(giants)).collect()
        if not more:
            break
        largest = sorted(more, key=lambda g: (-g["size"], g["hash"]))[: shards - 1 - len(giants)]
        giants += [g["hash"] for g in largest]
        total -= sum(g["size"] for g in largest)
    cuts = minimax_cuts(groups.filter(~F.col("hash").isin(giants)), shards - len(giants))
    shard = sum((F.when(F.col("hash") >= c, 1).otherwise(0) for c in cuts), F.lit(len(giants)))
    for k, hot in enumerate(giants):
        shard = F.when(F.col("hash") == hot, k).otherwise(shard)
    return numbered(rows.withColumn("shard", shard.cast("int")), "shard", ["id", "hash"], "slot").select(
        F.col("id").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard", "slot")


def write_shards(docs: DataFrame, placed: DataFrame, folder: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` into ``folder`` with one subfolder per shard; ids must be unique."""
    docs.join(placed.select(id_col, "shard", "slot"), id_col).write.partitionBy("shard").parquet(folder)
