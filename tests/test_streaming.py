import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F


def _split(spark, df, order, folder, name, parts, landing=None):
    """Write ``df`` as ``parts`` Parquet files in ``order`` (arrival order), oldest first."""
    ranked = df.withColumn("_r", F.row_number().over(Window.orderBy(*order)))
    n = df.count()
    paths = []
    for i in range(parts):
        part = ranked.where((F.col("_r") > n * i // parts) & (F.col("_r") <= n * (i + 1) // parts)).drop("_r")
        path = os.path.join(folder, f"_stage_{i}")
        part.coalesce(1).write.parquet(path)
        f = [x for x in os.listdir(path) if x.endswith(".parquet")][0]
        paths.append((os.path.join(path, f), os.path.join(landing or folder, f"{name}-{i:03d}.parquet")))
    return paths


def _land(paths, upto):
    for src, dst in paths[:upto]:
        if not os.path.exists(dst):
            os.link(src, dst)


def test_tables_stored_as_folders_and_old_files_are_read(spark, sf001, scratch):
    import os
    import time

    from flowyard.sources.landing import land_files
    plays = spark.read.parquet(f"{sf001}/plays.parquet")
    plays.repartition(3).write.parquet(f"{scratch}/in/plays.parquet")

    def new_rows():
        landed = land_files(spark, f"{scratch}/in", "plays.parquet", f"{scratch}/seen", f"{scratch}/staged")
        n = landed.new().count()
        landed.mark_loaded()
        return n

    assert new_rows() == plays.count()
    plays.limit(7).coalesce(1).write.mode("append").parquet(f"{scratch}/in/plays.parquet")
    newest = max((e.path for e in os.scandir(f"{scratch}/in/plays.parquet") if e.name.startswith("part-")), key=os.path.getmtime)
    month_ago = time.time() - 31 * 86400
    os.utime(newest, (month_ago, month_ago))
    assert new_rows() == 7
    assert new_rows() == 0
