"""Vehicle rental KPI reports.

Input is a rentals DataFrame with ``user_id``, ``vehicle_id``,
``pickup_location``, ``rental_start_time``, ``duration_hours`` and
``total_amount`` (use :func:`with_duration` to derive hours from start and
end times), plus users, locations (``location_id``) and vehicles
(``vehicle_id``, ``vehicle_type``). The four reports share one joined input,
which the report job persists so the source is read once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowyard.functions.times import duration_hours
from flowyard.operators.joins import bounded_broadcast
from flowyard.sources.files import write_parquet


def with_duration(rentals: DataFrame, start: str = "rental_start_time", end: str = "rental_end_time") -> DataFrame:
    """Add ``duration_hours``: whole-second difference of end and start, in hours."""
    return rentals.withColumn("duration_hours", duration_hours(start, end))


def rentals_with_users(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Rentals of known users (a user listed twice doubles its rentals)."""
    return rentals.join(users.select("user_id"), "user_id")


def rentals_with_fleet(rentals: DataFrame, locations: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Rentals at known pickup locations of known vehicles, with the vehicle type."""
    locs = bounded_broadcast(locations.select(F.col("location_id").alias("pickup_location")))
    fleet = bounded_broadcast(vehicles.select("vehicle_id", "vehicle_type"))
    return rentals.join(locs, "pickup_location").join(fleet, "vehicle_id")


def rental_daily_metrics(rentals_users: DataFrame) -> DataFrame:
    """Per UTC day of rental start: rentals, revenue, mean value, longest/shortest/mean hours."""
    g = (rentals_users.where(F.col("rental_start_time").isNotNull())
         .groupBy(F.window("rental_start_time", "1 day").alias("w"))
         .agg(F.count(F.lit(1)).alias("total_transactions"), F.sum("total_amount").alias("total_revenue"),
              F.avg("total_amount").alias("average_transaction_value"),
              F.max("duration_hours").alias("max_rental_duration"),
              F.min("duration_hours").alias("min_rental_duration"),
              F.avg("duration_hours").alias("avg_rental_duration")))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    *[c for c in g.columns if c != "w"])


def rental_user_metrics(rentals_users: DataFrame) -> DataFrame:
    """Per renter: rentals, total, mean, largest and smallest spend, total hours."""
    return (rentals_users.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("total_user_transactions"),
                 F.sum("total_amount").alias("user_total_revenue"),
                 F.avg("total_amount").alias("average_user_spending"),
                 F.sum("duration_hours").alias("total_user_rental_hours"),
                 F.max("total_amount").alias("max_user_spending"),
                 F.min("total_amount").alias("min_user_spending")))


def location_performance(rentals_fleet: DataFrame) -> DataFrame:
    """Per pickup location: revenue, rentals, mean/max/min amount and distinct vehicles."""
    return (rentals_fleet.groupBy(F.col("pickup_location").alias("location_id"))
            .agg(F.sum("total_amount").alias("location_total_revenue"),
                 F.count(F.lit(1)).alias("location_total_transactions"),
                 F.avg("total_amount").alias("average_transaction_amount_at_location"),
                 F.max("total_amount").alias("max_transaction_amount"),
                 F.min("total_amount").alias("min_transaction_amount"),
                 F.count_distinct("vehicle_id").alias("unique_vehicles_used_at_location")))


def vehicle_type_performance(rentals_fleet: DataFrame) -> DataFrame:
    """Per vehicle type: revenue, rentals, mean/max/min amount and mean hours."""
    return (rentals_fleet.groupBy("vehicle_type")
            .agg(F.sum("total_amount").alias("type_total_revenue"),
                 F.count(F.lit(1)).alias("type_total_transactions"),
                 F.avg("total_amount").alias("average_transaction_amount_by_type"),
                 F.max("total_amount").alias("max_transaction_amount_by_type"),
                 F.min("total_amount").alias("min_transaction_amount_by_type"),
                 F.avg("duration_hours").alias("avg_rental_duration_by_type")))


def write_rental_reports(rentals: DataFrame, users: DataFrame, locations: DataFrame, vehicles: DataFrame,
                         out: str) -> dict[str, str]:
    """Compute the four reports from one persisted input and overwrite each Parquet report."""
    shared = rentals.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        by_user = rentals_with_users(shared, users)
        by_fleet = rentals_with_fleet(shared, locations, vehicles)
        reports = {"daily_metrics": rental_daily_metrics(by_user), "user_metrics": rental_user_metrics(by_user),
                   "location_performance": location_performance(by_fleet),
                   "vehicle_type_performance": vehicle_type_performance(by_fleet)}
        paths = {}
        for name, df in reports.items():
            paths[name] = f"{out.rstrip('/')}/{name}"
            write_parquet(df, paths[name])
        return paths
    finally:
        shared.unpersist()
