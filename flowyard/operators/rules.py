"""Record rule checks and log-level counts.

Both are row-wise checks expressed as Spark column expressions, followed by
ordinary aggregation, so they run at any scale without Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Log levels counted by default.
LOG_LEVELS = ("INFO", "ERROR", "WARNING")


def check_records(df: DataFrame, id_col: str, phones_col: str, salary_col: str,
                  phone_length: int = 10, min_salary: float = 3000) -> DataFrame:
    """Flag person records that break the intake rules.

    ``invalid_phones`` counts phone numbers not exactly ``phone_length``
    characters long; ``numeric_id`` is the id with spaces removed when that
    leaves only digits (else NULL); a record is ``rejected`` when any phone is
    invalid or the salary is below ``min_salary`` (or missing), with the
    reasons listed.
    """
    phones = F.coalesce(F.col(phones_col), F.array().cast("array<string>"))
    bad_phones = F.size(F.filter(phones, lambda p: p.isNull() | (F.length(p) != phone_length)))
    compact = F.regexp_replace(F.col(id_col), " ", "")
    numeric = F.when(compact.rlike(r"^[0-9]+$"), compact.try_cast("decimal(38,0)"))
    low_salary = F.coalesce(F.col(salary_col) < min_salary, F.lit(True))
    reasons = F.array_compact(F.array(F.when(bad_phones > 0, F.lit("phone_length")),
                                      F.when(low_salary, F.lit("salary_floor")),
                                      F.when(numeric.isNull(), F.lit("id_not_numeric"))))
    return (df.withColumn("invalid_phones", bad_phones)
            .withColumn("numeric_id", numeric)
            .withColumn("rejected", (bad_phones > 0) | low_salary)
            .withColumn("reasons", reasons))


def rule_summary(checked: DataFrame) -> DataFrame:
    """Totals of checked records: rejected, invalid phones, low salaries, non-numeric ids."""
    return checked.agg(F.count(F.lit(1)).alias("records"), F.count_if("rejected").alias("rejected"),
                       F.sum("invalid_phones").alias("invalid_phones"),
                       F.count_if(F.array_contains("reasons", "salary_floor")).alias("below_salary_floor"),
                       F.count_if(F.col("numeric_id").isNull()).alias("non_numeric_ids"))


def log_level_counts(lines: DataFrame, text_col: str = "line", levels: tuple[str, ...] = LOG_LEVELS) -> DataFrame:
    """Lines per known level (the text before the first ``:``), zero for levels never seen."""
    spark = lines.sparkSession
    prefix = F.substring_index(F.col(text_col), ":", 1)
    counts = (lines.where(prefix.isin(*levels))
              .groupBy(prefix.alias("level")).agg(F.count(F.lit(1)).alias("lines")))
    known = spark.createDataFrame([(lv,) for lv in levels], "level string")
    return known.join(F.broadcast(counts), "level", "left").select(
        "level", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
