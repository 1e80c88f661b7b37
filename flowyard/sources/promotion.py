"""Promote landed files one by one: a valid file moves on, an invalid one stays where it landed.

A bad row thus holds back its own file only. Files move by renaming, which a
file system does at once or not at all, so the next job never sees half a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowyard.operators.validation import file_report
from flowyard.session import stage
from flowyard.sources.tables import _fs


def landed_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Data files below ``folder`` with their place in it; names that begin with ``_`` or ``.`` are left out."""
    fs, root, _ = _fs(spark, folder)
    if not fs.exists(root):
        return {}
    base, found, files = fs.resolvePath(root).toString(), {}, fs.listFiles(root, True)
    while files.hasNext():
        path = files.next().getPath().toString()
        place = path[len(base):].strip("/")
        if not any(part.startswith(("_", ".")) for part in place.split("/")):
            found[path] = place
    return found


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, never over another one."""
    fs, to, jvm = _fs(spark, target)
    if fs.exists(to):
        raise FileExistsError(target)
    fs.mkdirs(to.getParent())
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(source), to):
        raise OSError(f"could not move {source} to {target}")


def promote_files(spark: SparkSession, landing: str, validated: str, contracts: dict[str, dict[str, str]]) -> DataFrame:
    """Judge every file of each dataset in ``landing`` and move the valid ones to the same place in ``validated``.

    Returns the report with one row per file: ``dataset``, ``place`` in the
    dataset's folder, the counts of ``file_report``, and ``promoted``. The report
    is written before the first file moves.
    """
    landing, validated = landing.rstrip("/"), validated.rstrip("/")
    places = {name: landed_files(spark, f"{landing}/{name}") for name in contracts}
    reports = []
    for name, files in places.items():
        named = spark.createDataFrame(list(files.items()), "file string, place string")
        reports.append(file_report(spark, list(files), contracts[name]).join(named, "file").withColumn("dataset", F.lit(name)))
    whole = reports[0]
    for r in reports[1:]:
        whole = whole.unionByName(r)
    report = stage(whole.withColumnRenamed("valid", "promoted"), "file-promotion-report")
    for r in report.where("promoted").select("dataset", "file", "place").collect():
        move_file(spark, r["file"], f"{validated}/{r['dataset']}/{r['place']}")
    return report.drop("file")


def promoted_counts(report: DataFrame) -> DataFrame:
    """How many files of each dataset were promoted, for the gate of the next job."""
    return report.groupBy("dataset").agg(F.count_if("promoted").alias("promoted"), F.count(F.lit(1)).alias("landed"))
