"""Pack documents into as few training sequences of fixed capacity as possible.

Only lengths matter for packing, and there are no more of them than the
capacity. So the corpus is reduced to a count per length, the packing is planned
on these counts, and every piece then looks up its place. The plan's cost does
not grow with the corpus.

The plan completes one bin at a time. A first plan fills each bin around the
largest length left with as little waste as possible and repeats it while the
lengths last. If that does not reach the lower bound, all fillings that no other
one dominates are tried from the last bins backwards, and branches are left as
soon as their waste rules out a better plan than the best so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowyard.llm.common import numbered, staged
from flowyard.llm.tokens import encoded_texts


class _Stock:
    """Counts per length, with the longest available length for any room."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts.copy()
        self.refresh()

    def refresh(self) -> None:
        self.longest = np.maximum.accumulate(np.where(self.counts > 0, np.arange(len(self.counts)), 0))

    def take(self, lengths: tuple[int, ...], times: int) -> None:
        np.subtract.at(self.counts, np.array(lengths, np.int64), times)
        self.refresh()


def _pair(stock: _Stock, room: int) -> tuple[int, ...]:
    """The two lengths that fill ``room`` best, the larger one as large as possible; a single one if none fits beside it."""
    first = np.flatnonzero(stock.counts[: room + 1])[::-1]
    first = first[first > 0]
    if not len(first):
        return ()
    second = np.minimum(stock.longest[room - first], first)
    alone = (second == first) & (stock.counts[first] < 2)
    second[alone] = stock.longest[first[alone] - 1]
    k = int(np.argmax(first + second))
    return (int(first[k]), int(second[k])) if second[k] else (int(first[k]),)


def _fullest(stock: _Stock, room: int) -> tuple[int, ...]:
    """A filling of ``room`` with little waste: copies of the longest length, then the best three lengths."""
    stock, base = _Stock(stock.counts), ()
    while room > 0 and (top := int(stock.longest[room])) and room > 3 * top:
        n = min(room // top - 2, int(stock.counts[top]))
        base += (top,) * n
        room -= n * top
        stock.take((top,), n)
    if room <= 0 or not stock.longest[room]:
        return base
    found = max((int(stock.longest[room]),), _pair(stock, room), key=sum)
    for a in np.flatnonzero(stock.counts[:room])[::-1].tolist():
        if sum(found) == room or 3 * a < sum(found):
            break
        if a:
            rest = _Stock(stock.counts)
            rest.take((a,), 1)
            found = max(found, (a, *_pair(rest, room - a)), key=sum)
    return base + found


def _first_plan(stock: _Stock) -> list[tuple[tuple[int, ...], int]]:
    stock, plan = _Stock(stock.counts), []
    while top := int(stock.longest[-1]):
        stock.take((top,), 1)
        lengths = (top, *_fullest(stock, len(stock.counts) - 1 - top))
        stock.take((top,), -1)
        plan.append((lengths, _repeats(stock, lengths)))
        stock.take(*plan[-1])
    return plan


def _repeats(stock: _Stock, lengths: tuple[int, ...]) -> int:
    """How often a bin can be filled in this way."""
    kinds, each = np.unique(lengths, return_counts=True)
    return int((stock.counts[kinds] // each).min())


class _Effort:
    """Steps that a search may still take."""

    def __init__(self, steps: int) -> None:
        self.left = steps

    def spend(self) -> bool:
        self.left -= 1
        return self.left >= 0


def _dominated(stock: _Stock, filling: tuple[int, ...], waste: int) -> bool:
    """Whether a length left over can take the place of some lengths of the filling that it is at least as long as.

    Those would fit wherever that length goes otherwise. Only up to three
    lengths are looked at; missing a dominated filling costs time, not bins.
    """
    for n in range(min(3, len(filling)) + 1):
        for some in set(combinations(filling, n)):
            other = int(stock.longest[sum(some) + waste])
            if other > sum(some) or n > 1 and other == sum(some):
                return True
    return False


def _undominated(stock: _Stock, room: int, slack: int, effort: _Effort) -> Iterator[tuple[int, ...]]:
    """Every filling of ``room`` that wastes at most ``slack`` and that no other filling dominates, by depth-first search."""
    lengths = np.flatnonzero(stock.counts[: room + 1])[::-1]
    lengths = lengths[lengths > 0].tolist()
    counts = [int(stock.counts[n]) for n in lengths]
    # All that the lengths from each place on could fill.
    below = np.cumsum([0, *(n * c for n, c in zip(lengths[::-1], counts[::-1], strict=True))])[::-1].tolist()
    waiting = [(0, room, ())]
    while waiting and effort.spend():
        i, left, chosen = waiting.pop()
        if left - below[i] > slack:
            continue
        while i < len(lengths) and lengths[i] > left:
            i += 1
        if i == len(lengths):
            rest = _Stock(stock.counts)
            rest.take(chosen, 1)
            if left <= slack and not _dominated(rest, chosen, left):
                yield chosen
            continue
        waiting += [(i + 1, left - n * lengths[i], chosen + (lengths[i],) * n) for n in range(min(counts[i], left // lengths[i]) + 1)]


def plan_bins(counts: np.ndarray, capacity: int, effort: int = 200_000) -> list[tuple[tuple[int, ...], int]]:
    """Bins as ``(lengths, times)`` that hold ``counts[length]`` items of each length up to ``capacity``.

    ``effort`` bounds the steps of the search that follows the first full plan.
    The plan is complete at any effort, and has the fewest bins possible if it
    reaches the lower bound or the search ends earlier.
    """
    counts = np.asarray(counts, np.int64)
    total = int(counts @ np.arange(len(counts)))
    least, stock, steps = -(-total // capacity), _Stock(counts), _Effort(effort)
    best = _first_plan(stock)
    fewest = sum(times for _, times in best)
    path: list[tuple[tuple[int, ...], int]] = []
    used = waste = 0

    def choices() -> Iterator[tuple[tuple[int, ...], int]]:
        """Ways to fill the next bin: as often as possible, then once, so that every mix of bins can come about."""
        top = int(stock.longest[-1])
        stock.take((top,), 1)
        found = _undominated(_Stock(stock.counts), capacity - top, (fewest - 1) * capacity - total - waste, steps)
        stock.take((top,), -1)
        for filling in found:
            lengths = (top, *filling)
            times = _repeats(stock, lengths)
            yield lengths, times
            if times > 1:
                yield lengths, 1

    options = [choices()] if fewest > least else []
    while options and fewest > least and steps.left > 0:
        chosen = next(options[-1], None)
        if chosen is None or waste > (fewest - 1) * capacity - total:
            options.pop()
            if path:
                lengths, times = path.pop()
                stock.take(lengths, -times)
                used, waste = used - times, waste - times * (capacity - sum(lengths))
            continue
        path.append(chosen)
        lengths, times = chosen
        stock.take(lengths, times)
        used, waste = used + times, waste + times * (capacity - sum(lengths))
        if not stock.longest[-1] and used < fewest:
            best, fewest = list(path), used
        options.append(choices() if stock.longest[-1] else iter(()))
    return best


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every text and ``end_id``, cut where they exceed ``capacity``.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (ids of the text before the
    piece), ``length`` and ``ids`` (little-endian unsigned 32-bit numbers). Of a
    cut text all pieces but the first are full. A null or empty text is one
    piece with the end id alone.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(key, texts):
        rows, piece, start, length, ids = [], [], [], [], []
        for row, text in enumerate(texts):
            raw, n = text.astype("<u4").tobytes(), len(text)
            edges = [0, *range(n % capacity or min(n, capacity), n + 1, capacity)]
            for k, (i, j) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                rows.append(row)
                piece.append(k)
                start.append(i)
                length.append(j - i)
                ids.append(raw[4 * i: 4 * j])
        return pa.record_batch([key.take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                                pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                               [id_col, "piece", "start", "length", "ids"])

    return encoded_texts(docs, id_col, text_col, tokenizer, end_id, cut,
                         f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int, key: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled without gaps. ``key`` names columns
    that tell rows of equal length apart. An empty table stays empty.
    """
    rows = staged(pieces, "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for r in rows.groupBy("length").count().collect():
        counts[r["length"]] = r["count"]
    places: dict[int, list] = {}
    taken, first = np.zeros(capacity + 1, np.int64), 0
    for lengths, times in plan_bins(counts, capacity):
        offset = 0
        for n in lengths:
            places.setdefault(n, []).append((int(taken[n]), first, offset))
            taken[n] += times
            offset += n
        first += times
    # One row per length: the rank at which each kind of bin begins to take it.
    table = rows.sparkSession.createDataFrame(sorted(places.items()), "length long, bins array<struct<rank:long,first:long,at:long>>")
    found = F.element_at(F.filter("bins", lambda b: b["rank"] <= F.col("_rank")), -1)
    return (numbered(rows, "length", key, "_rank").join(F.broadcast(table), "length").withColumn("_bin", found)
            .select(*rows.columns, (F.col("_bin.first") + F.col("_rank") - F.col("_bin.rank")).alias("sequence_id"),
                    F.col("_bin.at").alias("offset")))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids: ``sequence_id`` and ``ids``, the joined ids of its pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"))
