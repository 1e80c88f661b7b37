"""Taxi trip state from start and end events, and the daily fare report.

Events apply in ``seq`` order: a valid start replaces the whole trip row, an
end patches the trip only if a start came before it, field by field (a JSON
null sets NULL, an absent field keeps the old value). That sequential rule
has an order-free form, used here so the work is one grouped aggregation
with partial aggregation and no per-trip sort:

* the trip row is the **last** valid start (greatest ``seq``);
* each end field is the value of the last end carrying it, if that end comes
  after the last start, and NULL otherwise (a later start erased it).

Per-trip summaries of any set of events combine with ``max``, so micro-batch
summaries can be merged in any order and a replayed batch changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowyard.functions.times import parse_seconds
from flowyard.session import pin_utc, read_table, run_folder

TRIP_FIELDS = ["trip_id", "pickup_location_id", "dropoff_location_id", "vendor_id", "pickup_datetime",
               "estimated_dropoff_datetime", "estimated_fare_amount", "dropoff_datetime", "rate_code",
               "passenger_count", "trip_distance", "fare_amount", "tip_amount", "total_amount", "payment_type",
               "trip_type"]
TRIP_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in TRIP_FIELDS])
MONEY = "decimal(10,2)"

# Start fields and their types in the trip row.
START_FIELDS = [("pickup_location_id", "bigint"), ("dropoff_location_id", "bigint"), ("vendor_id", "bigint"),
                ("pickup_datetime", "string"), ("estimated_dropoff_datetime", "string"),
                ("estimated_fare_amount", MONEY)]
# End fields that patch a trip and their types.
END_FIELDS = [("dropoff_datetime", "string"), ("fare_amount", MONEY), ("tip_amount", MONEY),
              ("total_amount", MONEY), ("trip_distance", "double"), ("passenger_count", "double"),
              ("payment_type", "double")]


def _typed(field: str, dtype: str) -> Column:
    c = F.col("_j")[field]
    return c if dtype == "string" else c.try_cast(dtype)


def classify_events(events: DataFrame) -> DataFrame:
    """Parse bodies and classify each event as an applicable start, an end, or an error."""
    keys = F.json_object_keys("body")
    e = (events.withColumn("_keys", keys).withColumn("_j", F.from_json("body", TRIP_SCHEMA))
         .withColumn("trip_id", F.col("_j")["trip_id"]))
    parsed = F.col("_keys").isNotNull() & F.col("trip_id").isNotNull()
    fare = _typed("estimated_fare_amount", MONEY)
    e = e.withColumn("kind", F.when(~parsed, "error")
                     .when(F.col("stream") == "trip_start", F.when(fare.isNotNull(), "start").otherwise("error"))
                     .when(F.col("stream") == "trip_end", "end").otherwise("error"))
    return e


def trip_summaries(events: DataFrame) -> DataFrame:
    """Per trip: the last valid start, the first valid start's seq, and the last value of each end field."""
    e = classify_events(events)
    start = F.struct(F.col("seq").alias("seq"), *[_typed(f, t).alias(f) for f, t in START_FIELDS])
    aggs = [F.max(F.when(F.col("kind") == "start", start)).alias("start"),
            F.min(F.when(F.col("kind") == "start", F.col("seq"))).alias("first_start_seq")]
    for f, t in END_FIELDS:
        present = (F.col("kind") == "end") & F.array_contains("_keys", f)
        aggs.append(F.max(F.when(present, F.struct(F.col("seq").alias("seq"), _typed(f, t).alias("v"))))
                    .alias("end_" + f))
    return e.where(F.col("kind") != "error").groupBy("trip_id").agg(*aggs)


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Combine summaries of several event sets (e.g. micro-batches) into one per trip."""
    aggs = [F.max("start").alias("start"), F.min("first_start_seq").alias("first_start_seq")]
    aggs += [F.max("end_" + f).alias("end_" + f) for f, _ in END_FIELDS]
    return summaries.groupBy("trip_id").agg(*aggs)


def trip_state(summaries: DataFrame) -> DataFrame:
    """One row per trip that has a valid start, with end fields after that start applied."""
    s = summaries.where(F.col("start").isNotNull())
    ends = [F.when(F.col("end_" + f + ".seq") > F.col("start.seq"), F.col("end_" + f + ".v")).alias(f)
            for f, _ in END_FIELDS]
    return s.select("trip_id", *[F.col("start." + f).alias(f) for f, _ in START_FIELDS], *ends).select(
        "trip_id", "pickup_location_id", "dropoff_location_id", "vendor_id", "pickup_datetime",
        "estimated_dropoff_datetime", "estimated_fare_amount", "dropoff_datetime", "fare_amount", "tip_amount",
        "total_amount", "trip_distance", "passenger_count", "payment_type")


def daily_fares(state: DataFrame) -> DataFrame:
    """Per pickup date: total, count, max, min and mean fare; unfinished trips count as 0."""
    fare = F.coalesce(F.col("fare_amount"), F.lit(0).cast(MONEY))
    return (state.where(F.col("pickup_datetime").isNotNull())
            .groupBy(F.substring("pickup_datetime", 1, 10).alias("pickup_date"))
            .agg(F.sum(fare).cast("decimal(20,2)").alias("total_fare"), F.count(F.lit(1)).alias("count_trips"),
                 F.max(fare).alias("max_fare"), F.min(fare).alias("min_fare"))
            .withColumn("average_fare", F.col("total_fare").cast("double") / F.col("count_trips")))


def event_counts(events: DataFrame, known_before: DataFrame | None = None) -> DataFrame:
    """Applied starts, applied ends and errors in a set of events.

    An end applies when its trip had a valid start earlier (in these events or,
    via ``known_before``, in earlier ones: a frame of ``trip_id`` and
    ``first_start_seq``).
    """
    e = classify_events(events)
    firsts = e.where(F.col("kind") == "start").groupBy("trip_id").agg(F.min("seq").alias("_first"))
    if known_before is not None:
        firsts = (firsts.unionByName(known_before.select("trip_id", F.col("first_start_seq").alias("_first")))
                  .groupBy("trip_id").agg(F.min("_first").alias("_first")))
    ends = e.where(F.col("kind") == "end").join(firsts, "trip_id", "left")
    return (e.where(F.col("kind") != "end").select("kind", F.lit(True).alias("_applied"))
            .unionByName(ends.select("kind", (F.col("_first") < F.col("seq")).alias("_applied")))
            .agg(F.count_if((F.col("kind") == "start")).alias("applied_starts"),
                 F.count_if((F.col("kind") == "end") & F.coalesce("_applied", F.lit(False))).alias("applied_ends"),
                 F.count_if(F.col("kind") == "end").alias("end_records"),
                 F.count_if(F.col("kind") == "error").alias("errors")))


def trip_state_batch_from_tables(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return trip_state(trip_summaries(read_table(spark, base, "trip_events")))


def write_fare_report(fares: DataFrame, reports: str, now: dt.datetime | None = None) -> DataFrame:
    """Write ``fares`` as a JSON report, one row per day, in a folder named after the time of the run; returns it read back."""
    stamp = (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%dT%H%M%S")
    path = f"{reports.rstrip('/')}/run={stamp}"
    # A day is a row, so the report is one small file.
    fares.coalesce(1).write.json(path)
    return fares.sparkSession.read.schema(fares.schema).json(path)


def daily_fares_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return write_fare_report(daily_fares(trip_state_batch_from_tables(spark, base)), run_folder(spark, "daily-fares"))


def trip_event_counts_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Applied starts, applied and skipped ends, and errors over all landed trip events."""
    pin_utc(spark)
    c = event_counts(read_table(spark, base, "trip_events"))
    return c.select("applied_starts", "applied_ends",
                    (F.col("end_records") - F.col("applied_ends")).alias("skipped_ends"), "errors")


def daily_durations(state: DataFrame) -> DataFrame:
    """Per pickup date: finished trips and their longest, shortest and mean duration in hours."""
    began, ended = parse_seconds("pickup_datetime"), parse_seconds("dropoff_datetime")
    trips = state.select(F.to_date(F.substring("pickup_datetime", 1, 10)).alias("pickup_date"),
                         ((F.unix_timestamp(ended) - F.unix_timestamp(began)) / 3600).alias("hours"))
    return (trips.where(F.col("hours").isNotNull()).groupBy("pickup_date")
            .agg(F.count(F.lit(1)).alias("finished_trips"), F.max("hours").alias("max_duration"),
                 F.min("hours").alias("min_duration"), F.avg("hours").alias("avg_duration")))


def trip_daily_durations_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return daily_durations(trip_state_batch_from_tables(spark, base))


def trips_under_way(state: DataFrame) -> DataFrame:
    """Per clock hour with a new trip: trips begun, the most under way at once, and when that was first reached.

    A trip adds one at its pickup and takes one away at its dropoff. The sums run
    within each hour, on top of what the earlier hours leave under way, so no
    task has to walk through the whole history.
    """
    began, ended = parse_seconds("pickup_datetime"), parse_seconds("dropoff_datetime")
    counted = state.select(began.alias("began"), ended.alias("ended")).where(F.col("ended") > F.col("began"))

    def step(at: Column, change: int, started: int) -> Column:
        return F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(started).alias("started"))

    # Each hour with a new trip also gets its first moment, at which nothing needs to change.
    steps = counted.select(F.inline(F.array(step(F.col("began"), 1, 1), step(F.col("ended"), -1, 0), step(F.date_trunc("hour", "began"), 0, 0))))
    moments = (steps.groupBy("at").agg(F.sum("change").alias("change"), F.sum("started").alias("started"))
               .withColumn("hour_start", F.date_trunc("hour", "at")))
    # One row per hour: the only window here without a partition is bounded by the calendar.
    earlier = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    left_over = moments.groupBy("hour_start").agg(F.sum("change").alias("change")).select(
        "hour_start", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("hour_start").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    levels = moments.withColumn("within", F.sum("change").over(so_far)).join(left_over, "hour_start")
    level = F.col("before") + F.col("within")
    return (levels.groupBy("hour_start").agg(F.sum("started").alias("trips_started"), F.max(level).alias("most_under_way"),
                                             F.min_by("at", F.struct(-level, F.col("at"))).alias("reached_at"))
            .where(F.col("trips_started") > 0))


def trips_under_way_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return trips_under_way(trip_state_batch_from_tables(spark, base))
