"""Near duplicates by SimHash: 64-bit fingerprints linked at a small Hamming distance.

The comparison is exact. Distinct fingerprints are dealt into tiles by the
population counts of three bit fields. Two fingerprints within the radius can
differ by no more than the radius over these counts together, so a tile meets
only the tiles near it, and the rest are skipped. The remaining work is
exclusive-or and bit counts over numpy blocks; it grows with the square of the
number of distinct fingerprints, which is the price of an exact answer.
"""

from __future__ import annotations

from itertools import product, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowyard.llm.common import staged
from flowyard.llm.components import connected_components

#: Bit fields whose population counts name a tile: 21, 21 and 22 bits.
FIELDS = ((1 << 21) - 1, ((1 << 21) - 1) << 21, ((1 << 22) - 1) << 42)
#: Weights that write three counts as one number; a count never reaches 100.
PLACES = (10_000, 100, 1)
HASH_SEED = 42
#: Pairs compared at once, which bounds the memory of a task.
BLOCK = 1 << 21


def text_fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of ``text`` with A-Z lower-cased; zero for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle + 1)
    starts = np.concatenate(([0], ends[: n - 1] + 1)).tolist()
    pieces = [joined[i:j] for i, j in zip(starts, ends[min(shingle, len(words)) - 1:].tolist(), strict=True)]
    hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(HASH_SEED)), np.uint64, n).astype(">u8").view(np.uint8)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        votes += np.unpackbits(hashes[at: at + BLOCK]).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``(id, bits)`` per row of ``docs``: the fingerprint as a signed long."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(x, shingle) for x in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col).cast("string")).alias("bits"))


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node reachable from each of ``n`` nodes over the links ``a``-``b``."""
    root = np.arange(n)
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(root, up := root[root]):
            root = up
    return root


def _links(home: np.ndarray, others: np.ndarray, radius: int, same: bool):
    """Links that connect all of ``home`` and ``others`` within the radius: at most one per fingerprint and block."""
    step = max(1, BLOCK // max(1, len(home)))
    for at in range(0, len(others), step):
        part = others[at: at + step]
        i, j = np.nonzero(np.bitwise_count(home[:, None] ^ part[None, :]) <= radius)
        if same:
            i, j = i[i < j + at], j[i < j + at]
        if len(i):
            both = np.concatenate((home, part))
            root = _roots(i, j + len(home), len(both))
            moved = np.flatnonzero(root != np.arange(len(both)))
            yield both[moved], both[root[moved]]


def _compare_tiles(radius: int):
    """Compare each tile with itself and with its visitors; rows come sorted by tile, its own fingerprints first."""
    def out(found):
        return pa.record_batch([pa.array(np.concatenate([x[k] for x in found]).view(np.int64)) for k in (0, 1)], ["a", "b"])

    def run(batches):
        tile, home, closed = None, [], None
        for batch in batches:
            tiles, visit, bits = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
            bits, found = bits.view(np.uint64), []
            edges = np.flatnonzero((np.diff(tiles) != 0) | (np.diff(visit) != 0)) + 1
            for i, j in zip([0, *edges.tolist()], [*edges.tolist(), len(tiles)], strict=True):
                if i == j:
                    continue
                if tiles[i] != tile:
                    tile, home, closed = tiles[i], [], None
                if visit[i]:
                    closed = np.concatenate(home) if closed is None and home else closed
                    if closed is not None:
                        found += _links(closed, bits[i:j], radius, False)
                else:
                    for part in home:
                        found += _links(part, bits[i:j], radius, False)
                    found += _links(bits[i:j], bits[i:j], radius, True)
                    home.append(bits[i:j])
            if found:
                yield out(found)

    return run


def fingerprint_links(classes: DataFrame, radius: int, tile_rows: int = 1 << 17) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct ``bits`` within ``radius`` differing bits.

    A tile of more than ``tile_rows`` fingerprints is split by hash, so one
    task holds no more than about that many while the others stream past it.
    """
    count = sum((F.bit_count(F.col("bits").bitwiseAND(F.lit(m if m < 1 << 63 else m - (1 << 64)))) * w
                 for m, w in zip(FIELDS, PLACES, strict=True)), F.lit(0))
    cells = classes.select("bits", count.cast("long").alias("cell"))
    # At most 22 * 22 * 23 cells exist, however large the input is.
    blocks = F.broadcast(cells.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("blocks")))
    own = cells.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("bits"), "blocks").cast("int"))
    near = [d for d in product(range(-radius, radius + 1), repeat=3) if sum(map(abs, d)) <= radius and d > (0, 0, 0)]
    steps = F.array(*[F.lit(sum(x * w for x, w in zip(d, PLACES, strict=True))) for d in near] or [F.lit(None).cast("int")])
    tile = (F.col("cell") * (1 << 32) + F.col("block")).alias("tile")
    home = own.select(tile, F.lit(0).alias("visit"), "bits")
    visitors = (cells.select("bits", F.explode(steps).alias("step"), "cell")
                .select("bits", (F.col("cell") + F.col("step")).alias("cell")).join(blocks, "cell")
                .select("cell", "bits", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block")))
    siblings = (own.filter("block < blocks - 1")
                .select("cell", "bits", F.explode(F.expr("sequence(block + 1, blocks - 1)")).alias("block")))
    meeting = home.unionByName(visitors.unionByName(siblings).select(tile, F.lit(1).alias("visit"), "bits"))
    return (meeting.repartition("tile").sortWithinPartitions("tile", "visit")
            .mapInArrow(_compare_tiles(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group the rows of ``docs`` whose fingerprints are linked, directly or over others.

    Returns per row ``id_col``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of its group. Null, empty and blank texts
    share the fingerprint zero and so form a group with all that lies near it.
    Repeated rows are kept; a null id never names a group unless all of its ids
    are null. Other columns of ``docs`` are ignored; an empty table gives no rows.
    """
    marks = staged(fingerprints(docs, id_col, text_col, shingle), "simhash")
    classes = staged(marks.groupBy("bits").agg(F.min("id").alias("first")), "simhash-classes")
    linked = classes.join(connected_components(fingerprint_links(classes, radius))
                          .withColumnRenamed("node", "bits"), "bits")
    named = linked.join(linked.groupBy("root").agg(F.min("first").alias("group")), "root").select("bits", "group")
    groups = classes.join(named, "bits", "left").select("bits", F.coalesce("group", "first").alias("component_id"))
    return (marks.join(groups, "bits")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))
