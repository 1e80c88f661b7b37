"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowyard.session import run_folder

#: Words are runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
NON_WORD = r"[\x20\x09-\x0D]+"


def staged(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as a Parquet table in the session's shared folder and read it back.

    Later steps then start from files that survive the loss of any executor,
    and the work behind ``df`` runs once.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.option("compression", compression).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def keyed(df: DataFrame, job: str) -> DataFrame:
    """Add ``_row``, a unique number for each row, and write the table so that the numbers stay."""
    return staged(df.withColumn("_row", F.monotonically_increasing_id()), job)


def settled(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add or replace columns that are costly to compute.

    The optimiser copies the expression of an ordinary column into every filter
    on it, and nested ones multiply. These columns come out of a generator with
    one row, past which filters are not moved.
    """
    one = F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))
    return df.select(*[df[c] for c in df.columns if c not in columns], one)


def text_words(text: Column) -> Column:
    """The words of a text as an array; an empty array for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NON_WORD), "")


def id_bucket(key: Column, buckets: int) -> Column:
    """CRC-32 of a key written as text, modulo ``buckets``: a split that never changes; null for a null key."""
    return F.crc32(key.cast("string").cast("binary")) % buckets


def numbered(rows: DataFrame, group: str, spread: list[str], name: str, part_rows: int = 100_000) -> DataFrame:
    """Add ``name``: gapless numbers from 0 within each value of ``group``, in no particular order.

    Groups of any size are numbered in parts of about ``part_rows`` rows, dealt
    by the hash of the columns ``spread``, and each part is then shifted by the
    rows of the parts before it.
    """
    parts = -(-rows.count() // part_rows) or 1
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*spread), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shift = (dealt.groupBy(group, "_part").agg(F.count("*").alias("_n"))
             .select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift")))
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*spread))
    return (dealt.withColumn("_place", place).join(shift, [group, "_part"])
            .withColumn(name, F.col("_shift") + F.col("_place") - 1).drop("_part", "_place", "_shift"))


def sampled(key: Column, share: float) -> Column:
    """Whether a row is in a sample of about ``share`` of all rows, by the whole hash of its key, so that no share is too small."""
    return F.xxhash64(key) < F.lit(int(max(0.0, min(1.0, share)) * (1 << 64)) - (1 << 63)) if share < 1 else F.lit(True)
