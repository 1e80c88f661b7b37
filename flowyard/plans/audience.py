"""How listeners use the music service: sessions, weekly retention and active listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowyard.operators.history import latest_so_far
from flowyard.plans.music import counted_plays
from flowyard.session import pin_utc, read_table, stage

SESSION_GAP_SECONDS = 30 * 60


def _known_listener(plays: DataFrame) -> DataFrame:
    return counted_plays(plays).where(F.col("user_id").isNotNull())


def listening_sessions(plays: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each listener's plays in sessions, which end where the next play starts more than ``gap_seconds`` later.

    A play begins a session if the listener's play before it is too long ago;
    the others belong to the last session begun. Both are looked up day by day,
    so a listener who plays around the clock is spread over tasks.
    """
    rows = stage(_known_listener(plays).groupBy("user_id", "listen_ts", "track_id").agg(F.count(F.lit(1)).alias("n")), "plays-by-second")
    timed = latest_so_far(rows, ["user_id"], "listen_ts", F.col("listen_ts"), "previous", before=True)
    pause = F.unix_seconds("listen_ts") - F.unix_seconds("previous")
    begins = F.when(F.coalesce(pause > gap_seconds, F.lit(True)), F.col("listen_ts"))
    return (latest_so_far(timed, ["user_id"], "listen_ts", begins, "session_start")
            .groupBy("user_id", "session_start")
            .agg(F.max("listen_ts").alias("session_end"), F.sum("n").alias("plays"), F.count_distinct("track_id").alias("tracks")))


def listener_retention(plays: DataFrame) -> DataFrame:
    """Per week of first play and later week: how many of those listeners play again.

    A listener's plays shrink to the set of their weeks before they are shuffled.
    """
    weeks = (_known_listener(plays).groupBy("user_id")
             .agg(F.collect_set(F.to_date(F.date_trunc("week", "listen_ts"))).alias("weeks"))
             .select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")))
    active = (weeks.groupBy("cohort_week", F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number"))
              .agg(F.count(F.lit(1)).alias("active_listeners")))
    # Everyone is active in week 0; a cohort has one row per week.
    size = F.max(F.when(F.col("week_number") == 0, F.col("active_listeners"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "week_number", size.alias("cohort_size"), "active_listeners",
                         (F.col("active_listeners") / size).alias("retention"))


def active_listeners(plays: DataFrame) -> DataFrame:
    """Per date: distinct listeners of that day, of the last 7 days and of the last 30.

    A day of a listener counts towards the dates from then on until their next
    day takes over or the period ends. So each adds one change up and one down
    per period, and the running sums of the changes are the exact counts.
    """
    days = _known_listener(plays).select("user_id", "listen_date").distinct()
    following = F.lead("listen_date").over(Window.partitionBy("user_id").orderBy("listen_date"))
    days = days.select("listen_date", following.alias("next"))

    def change(date, daily, weekly, monthly):
        return F.struct(date.alias("listen_date"), F.lit(daily).alias("d"), F.lit(weekly).alias("w"), F.lit(monthly).alias("m"))

    def ends(length):
        return F.least(F.date_add("listen_date", length), "next")

    changes = days.select(F.inline(F.array(change(F.col("listen_date"), 1, 1, 1), change(ends(7), 0, -1, 0), change(ends(30), 0, 0, -1))))
    per_date = changes.groupBy("listen_date").agg(*[F.sum(c).alias(c) for c in "dwm"])
    # One row per date: the only window here without a partition is bounded by the calendar.
    so_far = Window.orderBy("listen_date").rowsBetween(Window.unboundedPreceding, 0)
    return (per_date.select("listen_date", F.col("d").alias("daily_listeners"), F.sum("w").over(so_far).alias("weekly_listeners"),
                            F.sum("m").over(so_far).alias("monthly_listeners"))
            .where(F.col("daily_listeners") > 0)
            .withColumn("stickiness", F.col("daily_listeners") / F.col("monthly_listeners")))


# --- table-reading entry points -------------------------------------------------

def listening_sessions_from_tables(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return listening_sessions(read_table(spark, base, "plays"))


def listener_retention_from_tables(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return listener_retention(read_table(spark, base, "plays"))


def active_listeners_from_tables(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return active_listeners(read_table(spark, base, "plays"))


# --- reference SQL (DuckDB) -----------------------------------------------------

_COUNTED_SQL = """
WITH p AS (
  SELECT user_id, track_id, try_strptime(listen_time, '%Y-%m-%d %H:%M:%S') AS ts FROM plays
  WHERE user_id IS NOT NULL AND regexp_full_match(listen_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
), c AS (SELECT * FROM p WHERE ts IS NOT NULL)"""

LISTENING_SESSIONS_SQL = _COUNTED_SQL + """,
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
      FROM c WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts, begins DESC ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS plays, count(DISTINCT track_id) AS tracks
FROM s GROUP BY user_id, session
"""

LISTENER_RETENTION_SQL = _COUNTED_SQL + """,
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM c),
f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
z AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_number, any_value(cohort_size) AS cohort_size,
       count(*) AS active_listeners, count(*) / any_value(cohort_size) AS retention
FROM w JOIN f USING (user_id) JOIN z USING (cohort_week) GROUP BY 1, 2
"""

ACTIVE_LISTENERS_SQL = _COUNTED_SQL + """,
d AS (SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM c)
SELECT t.day AS listen_date, count(DISTINCT CASE WHEN d.day = t.day THEN user_id END) AS daily_listeners,
       count(DISTINCT CASE WHEN d.day > t.day - 7 THEN user_id END) AS weekly_listeners, count(DISTINCT user_id) AS monthly_listeners,
       count(DISTINCT CASE WHEN d.day = t.day THEN user_id END) / count(DISTINCT user_id) AS stickiness
FROM (SELECT DISTINCT day FROM d) t JOIN d ON d.day BETWEEN t.day - 29 AND t.day GROUP BY t.day
"""
