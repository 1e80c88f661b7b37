"""Music service KPIs: daily genre figures, hourly engagement, track charts.

Plays are the largest table and heavily skewed (one track can hold a tenth of
all plays), so every report first aggregates plays to the grain it needs
(date x track, or date x hour x user) with map-side partial aggregation, and
only then joins the bounded song catalogue, broadcast behind a size check.
Duplicate song rows multiply plays, as the warehouse definitions require,
which the aggregated form reproduces by carrying per-track multiplicities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowyard.functions.times import parse_seconds
from flowyard.functions.values import bucketize
from flowyard.operators.joins import bounded_broadcast
from flowyard.operators.profile import normalize_text
from flowyard.session import pin_utc, read_table, stage

# Listener age bins, right-closed: (low, high] -> label, youngest first.
AGE_BINS = [(0, 25, "18-25"), (25, 35, "26-35"), (35, 45, "36-45"),
            (45, 55, "46-55"), (55, 65, "56-65"), (65, 100, "66+")]


def counted_plays(plays: DataFrame) -> DataFrame:
    """Plays whose ``listen_time`` is exactly ``yyyy-MM-dd HH:mm:ss``, with date and hour."""
    ts = parse_seconds("listen_time")
    return (plays.withColumn("listen_ts", ts)
            .where(F.col("listen_ts").isNotNull())
            .withColumn("listen_date", F.to_date(F.substring("listen_time", 1, 10)))
            .withColumn("listen_hour", F.substring("listen_time", 12, 2).cast("int")))


def age_group(age) -> F.Column:
    """Right-closed age bin label, NULL outside (0, 100]."""
    edges = [AGE_BINS[0][0]] + [high for _, high, _ in AGE_BINS]
    return bucketize(age, edges, [label for _, _, label in AGE_BINS])


def _age_order(label) -> F.Column:
    expr = None
    for i, (_, _, name) in enumerate(AGE_BINS):
        expr = F.when(label == name, i) if expr is None else expr.when(label == name, i)
    return expr


def genre_daily_kpis(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Per listening date and genre: plays, share of the day, mean duration, top track.

    Counted plays are left-joined to songs on ``track_id``; a track listed in
    k song rows counts k times and an unknown track once with no genre.
    ``popularity_index`` divides by all joined rows of the day, including rows
    without a genre. Ties for the top track go to the smallest ``track_id``.
    """
    per_track = (counted_plays(plays).groupBy("listen_date", "track_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    song_genres = (songs.groupBy("track_id", "track_genre")
                   .agg(F.count(F.lit(1)).alias("k"),
                        F.sum(F.col("duration_ms") / F.lit(1000.0)).alias("dur_sum"),
                        F.count("duration_ms").alias("dur_n")))
    joined = per_track.join(bounded_broadcast(song_genres), "track_id", "left")
    joined = joined.withColumn("rows", F.col("n") * F.coalesce(F.col("k"), F.lit(1)))
    # One row per date and genre (the null genre included, for the day's total);
    # the day total is a window over a date's genre rows, bounded by the genres.
    genres = (joined.groupBy("listen_date", "track_genre")
              .agg(F.sum("rows").alias("listen_count"),
                   F.try_divide(F.sum(F.col("n") * F.col("dur_sum")),
                                F.sum(F.col("n") * F.col("dur_n"))).alias("average_duration"),
                   F.min_by("track_id", F.struct(-F.col("rows"), F.col("track_id")))
                   .alias("most_popular_track_id")))
    day = Window.partitionBy("listen_date")
    return (genres.withColumn("day_rows", F.sum("listen_count").over(day))
            .where(F.col("track_genre").isNotNull())
            .select("listen_date", "track_genre", "listen_count",
                    (F.col("listen_count") / F.col("day_rows")).alias("popularity_index"),
                    "average_duration", "most_popular_track_id"))


def hourly_kpis(plays: DataFrame, songs: DataFrame, listeners: DataFrame) -> DataFrame:
    """Per listening date and hour: listeners, top artist, sessions, diversity, age group.

    Counted plays are inner-joined to songs (track) and listeners (user);
    repeated song or listener rows multiply rows, carried here as weights
    ``ks`` (song rows of the track) and ``kl`` (listener rows of the user).
    The age-group count joins listeners once more, so it is weighted by the
    listener rows of each bin as well.

    Plays are read and joined once. All figures come from two summaries, one
    per hour and listener and one per hour and track.
    """
    keys = ["listen_date", "listen_hour"]
    counted = counted_plays(plays).where(F.col("user_id").isNotNull()).select(*keys, "user_id", "track_id", "listen_time")
    tracks = songs.groupBy("track_id").agg(F.count(F.lit(1)).alias("ks"))
    users = listeners.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("kl"))
    known = stage(counted.join(bounded_broadcast(tracks), "track_id").join(users, "user_id"), "hourly-plays")

    per_user = known.groupBy(*keys, "user_id").agg(F.count_distinct("listen_time").alias("sessions"), F.sum(F.col("ks") * F.col("kl")).alias("rows"))
    per_track = known.groupBy(*keys, "track_id").agg(F.sum("kl").alias("rows"))
    totals = per_user.groupBy(*keys).agg(F.count(F.lit(1)).alias("unique_listeners"), F.avg("sessions").alias("avg_sessions_per_user"),
                                         F.sum("rows").alias("rows"))
    diversity = per_track.groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_tracks"))
    artist_rows = (songs.where(F.col("artists").isNotNull())
                   .groupBy("track_id", "artists").agg(F.count(F.lit(1)).alias("ka")))
    artists = (per_track.join(bounded_broadcast(artist_rows), "track_id")
               .groupBy(*keys, "artists").agg(F.sum(F.col("ka") * F.col("rows")).alias("r"))
               .groupBy(*keys).agg(F.min_by(F.struct("artists", "r"), F.struct(-F.col("r"), F.col("artists"))).alias("top")))
    bins = (listeners.where(F.col("user_id").isNotNull())
            .withColumn("age_group", age_group("user_age"))
            .where(F.col("age_group").isNotNull())
            .groupBy("user_id", "age_group").agg(F.count(F.lit(1)).alias("kb")))
    ages = (per_user.join(bins, "user_id")
            .groupBy(*keys, "age_group").agg(F.sum(F.col("rows") * F.col("kb")).alias("r"))
            .groupBy(*keys).agg(F.min_by("age_group", F.struct(-F.col("r"), _age_order(F.col("age_group"))))
                                .alias("most_engaged_age_group")))
    youngest = AGE_BINS[0][2]
    return (totals.join(diversity, keys).join(artists, keys, "left").join(ages, keys, "left")
            .select("listen_date", "listen_hour", "unique_listeners",
                    F.col("top.r").alias("listen_counts"), F.col("top.artists").alias("top_artist"), "avg_sessions_per_user",
                    (F.col("distinct_tracks") / F.col("rows")).alias("diversity_index"),
                    F.coalesce("most_engaged_age_group", F.lit(youngest)).alias("most_engaged_age_group")))


def track_daily_kpis(plays: DataFrame, relative_sd: float | None = None) -> DataFrame:
    """Per track and date: plays, distinct listeners, and epoch-second totals.

    ``total_listen_seconds`` sums the plays' epoch seconds and
    ``avg_listen_seconds`` averages them (the historical "listening time"
    definition). Distinct listeners are exact by default: Spark plans the
    distinct count as a (track, date, user) pre-aggregation, so a hot track
    spreads over many tasks. With ``relative_sd`` set they use HyperLogLog++
    instead, whose error exceeds 5% on groups of fewer than about 20 users.
    """
    cp = counted_plays(plays).where(F.col("track_id").isNotNull())
    secs = F.unix_seconds("listen_ts")
    listeners = (F.count_distinct("user_id") if relative_sd is None
                 else F.approx_count_distinct("user_id", relative_sd))
    return (cp.groupBy("track_id", "listen_date")
            .agg(F.count(F.lit(1)).alias("play_count"),
                 listeners.alias("unique_listeners"),
                 F.sum(secs).alias("total_listen_seconds"),
                 F.avg(secs).alias("avg_listen_seconds")))


def top_tracks_per_genre(plays: DataFrame, songs: DataFrame, k: int = 3) -> DataFrame:
    """Tracks ranked in the top ``k`` by plays within each date and genre, ties kept."""
    per_track = (counted_plays(plays).groupBy("listen_date", "track_id")
                 .agg(F.count(F.lit(1)).alias("play_count")))
    catalogue = songs.where(F.col("track_genre").isNotNull()).select(
        "track_id", "track_name", "artists", "track_genre")
    w = Window.partitionBy("listen_date", "track_genre").orderBy(F.desc("play_count"))
    return (per_track.join(bounded_broadcast(catalogue), "track_id")
            .withColumn("rank", F.rank().over(w))
            .where(F.col("rank") <= k)
            .select("listen_date", "track_genre", "track_id", "track_name", "artists",
                    "play_count", F.col("rank").cast("int")))


def daily_chart(top_tracks: DataFrame, k: int = 5) -> DataFrame:
    """Re-rank top-track rows by plays within each date and keep ranks up to ``k``.

    The chart ranks track rows, not genres, so one date may list a track once
    per genre it appears under, and ties can lengthen the chart.
    """
    w = Window.partitionBy("listen_date").orderBy(F.desc("play_count"))
    return (top_tracks.withColumn("daily_rank", F.rank().over(w))
            .where(F.col("daily_rank") <= k)
            .select("listen_date", F.col("daily_rank").cast("int"), "track_genre", "track_id",
                    "track_name", "play_count"))


# --- table-reading entry points -------------------------------------------------

def genre_daily_kpis_from_tables(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return genre_daily_kpis(read_table(spark, base, "plays"), read_table(spark, base, "songs"))


def hourly_kpis_from_tables(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return hourly_kpis(read_table(spark, base, "plays"), read_table(spark, base, "songs"),
                       read_table(spark, base, "listeners"))


def track_daily_kpis_from_tables(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return track_daily_kpis(read_table(spark, base, "plays"))


def top_tracks_per_genre_from_tables(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return top_tracks_per_genre(read_table(spark, base, "plays"), read_table(spark, base, "songs"))


def daily_chart_from_tables(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return daily_chart(top_tracks_per_genre(read_table(spark, base, "plays"),
                                            read_table(spark, base, "songs")))


# --- reference SQL (DuckDB) stating what the reports return ---------------------

_COUNTED_PLAYS_SQL = """
counted AS (
  SELECT user_id, track_id, listen_time,
         CAST(substr(listen_time, 1, 10) AS DATE) AS listen_date,
         CAST(substr(listen_time, 12, 2) AS INTEGER) AS listen_hour
  FROM plays
  WHERE regexp_full_match(listen_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
    AND try_strptime(listen_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)"""

GENRE_DAILY_KPIS_SQL = "WITH" + _COUNTED_PLAYS_SQL + """,
joined AS (
  SELECT c.listen_date, c.track_id, s.track_genre, s.duration_ms
  FROM counted c LEFT JOIN songs s ON c.track_id = s.track_id
),
day AS (SELECT listen_date, count(*) AS day_rows FROM joined GROUP BY listen_date),
per_track AS (
  SELECT listen_date, track_genre, track_id, count(*) AS n
  FROM joined WHERE track_genre IS NOT NULL GROUP BY ALL
),
top AS (
  SELECT listen_date, track_genre, track_id FROM (
    SELECT *, row_number() OVER (PARTITION BY listen_date, track_genre
                                 ORDER BY n DESC, track_id) AS rn FROM per_track) WHERE rn = 1
)
SELECT g.listen_date, g.track_genre, g.listen_count,
       g.listen_count / d.day_rows AS popularity_index,
       g.average_duration, t.track_id AS most_popular_track_id
FROM (SELECT listen_date, track_genre, count(*) AS listen_count,
             avg(duration_ms / 1000.0) AS average_duration
      FROM joined WHERE track_genre IS NOT NULL GROUP BY ALL) g
JOIN day d USING (listen_date)
JOIN top t USING (listen_date, track_genre)
"""

HOURLY_KPIS_SQL = "WITH" + _COUNTED_PLAYS_SQL + """,
joined AS (
  SELECT c.listen_date, c.listen_hour, c.user_id, c.track_id, c.listen_time, s.artists, l.user_age
  FROM counted c JOIN songs s ON c.track_id = s.track_id JOIN listeners l ON c.user_id = l.user_id
),
totals AS (
  SELECT listen_date, listen_hour, count(DISTINCT user_id) AS unique_listeners,
         count(DISTINCT track_id) / count(*) AS diversity_index
  FROM joined GROUP BY ALL
),
sess AS (
  SELECT listen_date, listen_hour, avg(s) AS avg_sessions_per_user FROM (
    SELECT listen_date, listen_hour, user_id, count(DISTINCT listen_time) AS s
    FROM joined GROUP BY ALL) GROUP BY ALL
),
art AS (
  SELECT listen_date, listen_hour, artists AS top_artist, r AS listen_counts FROM (
    SELECT *, row_number() OVER (PARTITION BY listen_date, listen_hour ORDER BY r DESC, artists) rn
    FROM (SELECT listen_date, listen_hour, artists, count(*) AS r FROM joined
          WHERE artists IS NOT NULL GROUP BY ALL)) WHERE rn = 1
),
binned AS (
  SELECT j.listen_date, j.listen_hour,
         CASE WHEN l2.user_age > 0 AND l2.user_age <= 25 THEN 0
              WHEN l2.user_age > 25 AND l2.user_age <= 35 THEN 1
              WHEN l2.user_age > 35 AND l2.user_age <= 45 THEN 2
              WHEN l2.user_age > 45 AND l2.user_age <= 55 THEN 3
              WHEN l2.user_age > 55 AND l2.user_age <= 65 THEN 4
              WHEN l2.user_age > 65 AND l2.user_age <= 100 THEN 5 END AS b
  FROM joined j JOIN listeners l2 ON j.user_id = l2.user_id
),
age AS (
  SELECT listen_date, listen_hour, b FROM (
    SELECT *, row_number() OVER (PARTITION BY listen_date, listen_hour ORDER BY r DESC, b) rn
    FROM (SELECT listen_date, listen_hour, b, count(*) AS r FROM binned WHERE b IS NOT NULL
          GROUP BY ALL)) WHERE rn = 1
)
SELECT t.listen_date, t.listen_hour, t.unique_listeners, a.listen_counts, a.top_artist,
       s.avg_sessions_per_user, t.diversity_index,
       ['18-25', '26-35', '36-45', '46-55', '56-65', '66+'][coalesce(g.b, 0) + 1]
         AS most_engaged_age_group
FROM totals t JOIN sess s USING (listen_date, listen_hour)
LEFT JOIN art a USING (listen_date, listen_hour)
LEFT JOIN age g USING (listen_date, listen_hour)
"""

TOP_TRACKS_PER_GENRE_SQL = "WITH" + _COUNTED_PLAYS_SQL + """,
per_track AS (SELECT listen_date, track_id, count(*) AS play_count FROM counted GROUP BY ALL),
ranked AS (
  SELECT p.listen_date, s.track_genre, p.track_id, s.track_name, s.artists, p.play_count,
         rank() OVER (PARTITION BY p.listen_date, s.track_genre ORDER BY p.play_count DESC) AS rank
  FROM per_track p JOIN songs s ON p.track_id = s.track_id WHERE s.track_genre IS NOT NULL
)
SELECT listen_date, track_genre, track_id, track_name, artists, play_count, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 3
"""

DAILY_CHART_SQL = "WITH top AS (" + TOP_TRACKS_PER_GENRE_SQL + """)
SELECT listen_date, CAST(daily_rank AS INTEGER) AS daily_rank, track_genre, track_id, track_name, play_count
FROM (SELECT *, rank() OVER (PARTITION BY listen_date ORDER BY play_count DESC) AS daily_rank FROM top)
WHERE daily_rank <= 5
"""


def hourly_plays_by_country(plays: DataFrame, listeners: DataFrame) -> DataFrame:
    """Counted plays per listening hour and cleaned listener country; unknown listeners count under a null country."""
    per_user = counted_plays(plays).groupBy("listen_date", "listen_hour", "user_id").agg(F.count(F.lit(1)).alias("n"))
    countries = (normalize_text(listeners.select("user_id", F.col("user_country").alias("country")), ["country"])
                 .groupBy("user_id").agg(F.max("country").alias("country")))
    return (per_user.join(countries, "user_id", "left").groupBy("listen_date", "listen_hour", "country")
            .agg(F.sum("n").alias("plays")))


def hourly_plays_by_country_from_tables(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return hourly_plays_by_country(read_table(spark, base, "plays"), read_table(spark, base, "listeners"))


HOURLY_PLAYS_BY_COUNTRY_SQL = r"""
SELECT CAST(substr(listen_time, 1, 10) AS DATE) AS listen_date, CAST(substr(listen_time, 12, 2) AS INT) AS listen_hour,
       country, count(*) AS plays
FROM plays LEFT JOIN (SELECT DISTINCT user_id, nullif(nullif(lower(trim(user_country)), ''), '?') AS country FROM listeners) USING (user_id)
WHERE regexp_full_match(listen_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
GROUP BY ALL
"""
