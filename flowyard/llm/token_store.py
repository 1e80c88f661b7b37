"""Store a corpus as token ids, compressed with one Huffman code for all of it.

A store is a folder with two Parquet tables. ``codes`` lists the ids that occur
with their code lengths, from which both sides build the same canonical code.
``texts`` holds the documents in ascending order of their ids. The bits of each
document are a block that can be decoded by itself, and their checkpoints let
one long document be decoded at many places at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowyard.llm.common import staged
from flowyard.llm.huffman import STRIDE, CodeBook, code_lengths
from flowyard.llm.tokens import encoded_texts, encoder

#: Token ids and payload bytes worked on at once.
WORK_IDS, WORK_BYTES = 1 << 18, 1 << 19
#: Token ids that a file of the store holds at least, but for the files of a small store.
PART_IDS = 1 << 18

TEXTS = "id long, n_ids long, checkpoints binary, payload binary"


def _binary_column(batch: pa.RecordBatch, column: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and the offsets of its rows in them."""
    col = batch.column(column).cast(pa.large_binary())
    offsets = np.frombuffer(col.buffers()[1], np.int64)[col.offset: col.offset + len(col) + 1]
    return np.frombuffer(col.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def _runs(offsets: np.ndarray, most: int):
    """Consecutive ranges of rows that hold about ``most`` together, at least one row each."""
    at = 0
    while at < len(offsets) - 1:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, to
        at = to


def _count_ids(width: str):
    """Per task, how often each id occurs."""
    def run(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(_binary_column(batch, 0)[0].view(width))
            if len(more) > len(total):
                total, more = more, total
            total[: len(more)] += more
        ids = np.flatnonzero(total)
        yield pa.record_batch([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    return run


def _bounds(ids: DataFrame, parts: int) -> np.ndarray:
    """Document ids that divide the documents into about equal ``parts``: the highest of each part but the last."""
    shares = [k / parts for k in range(1, parts)]
    bounds = ids.select(F.percentile_approx("id", shares, max(10_000, 50 * parts))).first()[0] if shares else None
    return np.array(bounds or [], np.int64)


def _compress(book: CodeBook, width: str, bounds: np.ndarray):
    def run(batches):
        for batch in batches:
            # Documents without an id come first.
            range_of = pa.array(np.searchsorted(bounds, batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()), pa.int32())
            data, offsets = _binary_column(batch, 1)
            data, ends = data.view(width), offsets // np.dtype(width).itemsize
            for i, j in _runs(ends, WORK_IDS):
                own = ends[i: j + 1] - ends[i]
                out, edges, checkpoints = book.encode(data[ends[i]: ends[j]], own)
                payload = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), j - i, [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(out.tobytes())])
                yield pa.record_batch([batch.column(0).slice(i, j - i), pa.array(np.diff(own)),
                                       pa.array([c.tobytes() for c in checkpoints], pa.binary()), payload.cast(pa.binary()),
                                       range_of.slice(i, j - i)],
                                      ["id", "n_ids", "checkpoints", "payload", "range"])

    return run


def _running_counts(batches):
    """Add the number of the task and how many ids come before each row in it."""
    part, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        ends = before + np.cumsum(batch.column(1).to_numpy())
        yield pa.record_batch([*batch.columns, pa.array(np.full(len(ends), part, np.int32)), pa.array(ends - batch.column(1).to_numpy())],
                              [*batch.schema.names, "part", "before"])
        before = int(ends[-1]) if len(ends) else before


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of every text, each followed by ``end_id``, into the new folder ``folder``.

    Null and empty texts are stored as the end id alone. Documents are ordered
    by their id (a whole number), null first; repeated ids are kept side by
    side. Other columns are ignored. An empty table gives a store without texts.
    """
    spark, width = docs.sparkSession, np.dtype(encoder(tokenizer).dtype).newbyteorder("<").str

    def row(key, texts):
        return pa.record_batch([key, pa.array([x.astype(width).tobytes() for x in texts], pa.binary())], ["id", "ids"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ids = staged(encoded_texts(source, "id", "text", tokenizer, end_id, row, "id long, ids binary"), "token-ids", "zstd")
    counts = (ids.select("ids").mapInArrow(_count_ids(width), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
              .toPandas())  # no more rows than the vocabulary has
    lengths = code_lengths(counts["n"].to_numpy(np.int64))
    codes = [(int(i), int(n)) for i, n in zip(counts["id"], lengths, strict=True)]
    spark.createDataFrame(codes, "id long, bits int").coalesce(1).write.parquet(f"{folder}/codes")
    book = CodeBook(counts["id"].to_numpy(np.int64), lengths)
    # Ranges come from the ids alone: to find them itself, Spark would compress every text a second time.
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + int(counts["n"].sum()) // PART_IDS)
    (ids.mapInArrow(_compress(book, width, _bounds(ids, parts)), f"{TEXTS}, range int")
     .repartitionById(parts, "range").drop("range").sortWithinPartitions("id")
     .mapInArrow(_running_counts, f"{TEXTS}, part int, before long")
     .write.option("compression", "none").parquet(f"{folder}/texts"))


def read_tokens(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of a store: ``id_col``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` are its
    token ids as little-endian unsigned 32-bit numbers.
    """
    codes = spark.read.parquet(f"{folder}/codes").toPandas()
    book = CodeBook(codes["id"].to_numpy(np.int64), codes["bits"].to_numpy(np.int64))
    texts = spark.read.schema(f"{TEXTS}, part int, before long").parquet(f"{folder}/texts")
    # A part is one written file, so this table has a row for each file.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = texts.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))

    def decode(batches):
        for batch in batches:
            data, offsets = _binary_column(batch, 3)
            checks, check_at = _binary_column(batch, 2)
            checks, check_at, sizes = checks.view("<u4"), check_at // 4, batch.column(1).to_numpy()
            for i, j in _runs(offsets, WORK_BYTES):
                lanes = np.diff(check_at[i: j + 1])
                at = checks[check_at[i]: check_at[j]] + 8 * np.repeat(offsets[i:j] - offsets[i], lanes)
                raw = book.decode(data[offsets[i]: offsets[j]], at).reshape(-1).data.cast("B")
                first = 4 * STRIDE * (check_at[i:j] - check_at[i])
                ids = [raw[a: a + 4 * n] for a, n in zip(first.tolist(), sizes[i:j].tolist(), strict=True)]
                yield pa.record_batch([batch.column(0).slice(i, j - i), batch.column(4).slice(i, j - i), pa.array(ids, pa.binary())],
                                      [id_col, "start", "ids"])

    return (texts.join(F.broadcast(parts), "part")
            .select("id", "n_ids", "checkpoints", "payload", (F.col("earlier") + F.col("before")).alias("start"))
            .mapInArrow(decode, f"`{id_col}` long, start long, ids binary"))
