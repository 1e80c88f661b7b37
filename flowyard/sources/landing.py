"""Land new files once, and keep their rows until a job has loaded them.

Landed files are read through a file stream with ``availableNow``: the stream
checkpoint records which files were taken, so nothing has to be moved or
deleted to "archive" them. Their rows are staged as numbered batches. A batch
stays new until the job marks it loaded, after its last commit, so a job that
fails on the way or is stopped by its gate finds the same rows on its next run.
A growing table can be staged by day. A load that must look at earlier rows of
the days it touches then reads only those days, however much has landed before.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowyard.sources.tables import _fs, exists, list_dirs
from flowyard.streaming.common import read_table_stream, run_to_completion

#: The partition column of tables that are staged by day.
DAY = "landed_day"


class LandedTable:
    """The staged batches of one table: ``landed_batch=<n>/attempt=<id>``, of which one complete attempt counts.

    Below that, the rows of a table landed with a day lie in ``landed_day=<date>``.
    """

    def __init__(self, spark: SparkSession, staging: str, schema: T.StructType) -> None:
        self.spark, self.staging, self.schema = spark, staging, schema
        self.batches: dict[str, str] = {}
        for batch in list_dirs(spark, staging):
            folder = f"{staging}/{batch}"
            complete = [a for a in sorted(list_dirs(spark, folder)) if exists(spark, f"{folder}/{a}/_SUCCESS")]
            if complete and not exists(spark, f"{folder}/_rejected"):
                self.batches[folder] = f"{folder}/{complete[0]}"
        self.pending = [b for b in self.batches if not exists(spark, f"{b}/_loaded")]

    def _read(self, folders: list[str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("landed_batch", T.IntegerType()), T.StructField(DAY, T.DateType())])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.staging).parquet(*folders)

    def new(self) -> DataFrame:
        """Rows that no job has loaded yet."""
        return self._read([self.batches[b] for b in self.pending]).select(*self.schema.fieldNames())

    def all(self, days: Collection[dt.date] | None = None) -> DataFrame:
        """All rows that ever landed, without rejected batches; with ``days``, only the files of those days are read."""
        rows = self._read(list(self.batches.values()))
        if days is not None:
            rows = rows.where(F.col(DAY).isin(list(days)))
        return rows.select(*self.schema.fieldNames())

    def new_days(self) -> list[dt.date]:
        """The days of the rows that no job has loaded yet."""
        rows = self._read([self.batches[b] for b in self.pending])
        return [r[0] for r in rows.select(DAY).where(F.col(DAY).isNotNull()).distinct().collect()]

    def latest(self, key: str) -> DataFrame:
        """For each ``key``, its rows in the newest batch that has it: later catalogues replace earlier ones."""
        rows = self._read(list(self.batches.values()))
        newest = rows.groupBy(F.col(key).alias("_key")).agg(F.max("landed_batch").alias("_newest"))
        same = rows[key].eqNullSafe(newest["_key"]) & (rows["landed_batch"] == newest["_newest"])
        return rows.join(newest, same, "left_semi").select(*self.schema.fieldNames())

    def _mark(self, name: str) -> None:
        for batch in self.pending:
            fs, path, _ = _fs(self.spark, f"{batch}/{name}")
            fs.mkdirs(path)

    def mark_loaded(self) -> None:
        """Count the new rows as loaded; call it after the last commit."""
        self._mark("_loaded")

    def reject(self) -> None:
        """Leave the new rows out of every later run."""
        self._mark("_rejected")


def land_files(spark: SparkSession, folder: str, pattern: str, checkpoint: str, staging: str, day: Column | None = None) -> LandedTable:
    """Stage the tables matching ``pattern`` in ``folder`` (files or folders of part files) that no earlier run took.

    ``day`` gives the date by which their rows are stored.
    """
    landed, staging = read_table_stream(spark, folder, pattern), staging.rstrip("/")

    def stage(batch: DataFrame, batch_id: int) -> None:
        target = f"{staging}/landed_batch={batch_id}/attempt=a{uuid.uuid4().hex[:12]}"
        if day is None:
            batch.write.parquet(target)
        else:
            batch.withColumn(DAY, day).hint("rebalance", F.col(DAY)).write.partitionBy(DAY).parquet(target)

    q = (landed.writeStream.foreachBatch(stage).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_completion(q)
    return LandedTable(spark, staging, landed.schema)
