"""Clickstream delivery records: decoding, enrichment, warehouse lines and offers.

Each delivery record carries ``data``: base64 of a UTF-8 JSON object. Records
are decoded with Spark's ``try_to_binary``/``from_json`` (no per-row Python),
enriched with a mobile flag and a traffic source category, and turned into
the 12-field CSV line the warehouse loads. Records that do not decode are
never dropped silently: the transform returns them as ``ProcessingFailed``
and the offer job quarantines them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowyard.session import pin_utc, read_table, stage

CLICK_FIELDS = ["id", "user_id", "session_id", "ip_address", "city", "state", "browser", "traffic_source",
                "uri", "event_type"]
CLICK_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in CLICK_FIELDS])

# Browser substrings that mark a mobile device.
MOBILE_MARKERS = ["Mobile", "iPhone", "Android", "iPad"]
# Traffic source substrings and their category, first match wins; anything else is Direct.
SOURCE_CATEGORIES = [(["Google", "Bing"], "Search Engine"), (["Facebook", "YouTube"], "Social Media"),
                     (["Email"], "Email")]
# Field order of the warehouse line.
LINE_FIELDS = ["id", "user_id", "session_id", "ip_address", "city", "state", "browser", "is_mobile",
               "traffic_source", "traffic_source_category", "uri", "event_type"]

DISCOUNT_PERCENT = 30
SPEND_THRESHOLD = 100


def decode_records(records: DataFrame, data: str = "data") -> DataFrame:
    """Add ``_ok`` (decodes to a JSON object), ``_keys`` and the fields as text.

    Absent fields read as ``''``; a JSON null stays NULL.
    """
    # Bytes that are not UTF-8 give a null here, like any other payload that does not decode.
    text = F.try_validate_utf8(F.try_to_binary(F.col(data), F.lit("base64")).cast("string"))
    keys = F.json_object_keys(text)
    parsed = F.from_json(text, CLICK_SCHEMA)
    out = records.withColumn("_text", text).withColumn("_keys", keys).withColumn("_j", parsed)
    out = out.withColumn("_ok", F.col("_keys").isNotNull())
    for f in CLICK_FIELDS:
        out = out.withColumn("_f_" + f, F.when(F.array_contains("_keys", f), F.col("_j")[f]).otherwise(F.lit("")))
    return out.drop("_text", "_j")


def is_mobile(browser: Column) -> Column:
    hit = F.lit(False)
    for m in MOBILE_MARKERS:
        hit = hit | browser.contains(m)
    return F.when(hit, "Yes").otherwise("No")


def source_category(source: Column) -> Column:
    expr = None
    for markers, label in SOURCE_CATEGORIES:
        cond = F.lit(False)
        for m in markers:
            cond = cond | source.contains(m)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("Direct")


def _enrichable(decoded: DataFrame) -> Column:
    return F.col("_ok") & F.col("_f_browser").isNotNull() & F.col("_f_traffic_source").isNotNull()


def enrich(decoded: DataFrame) -> DataFrame:
    """Decoded records with ``is_mobile`` and ``traffic_source_category``."""
    return (decoded.where(_enrichable(decoded))
            .withColumn("_f_is_mobile", is_mobile(F.col("_f_browser")))
            .withColumn("_f_traffic_source_category", source_category(F.col("_f_traffic_source"))))


def clickstream_enrichment(records: DataFrame, *more: str) -> DataFrame:
    """One row per record that decodes to an object with browser and source present or absent.

    ``more`` names columns of ``records`` to keep in front.
    """
    e = enrich(decode_records(records))
    return e.select(*more, "record_id", F.col("_f_id").try_cast("bigint").alias("id"),
                    F.col("_f_user_id").try_cast("bigint").alias("user_id"),
                    *[F.col("_f_" + c).alias(c) for c in ["session_id", "ip_address", "city", "state", "browser",
                                                          "is_mobile", "traffic_source", "traffic_source_category",
                                                          "uri", "event_type"]])


def _quoted(c: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(F.coalesce(c, F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))


def warehouse_line(decoded_enriched: DataFrame) -> Column:
    """The 12 double-quoted, comma-separated fields plus a newline."""
    return F.concat(F.concat_ws(",", *[_quoted(F.col("_f_" + f)) for f in LINE_FIELDS]), F.lit("\n"))


def clickstream_transform(records: DataFrame) -> DataFrame:
    """Every record back with its id: ``Ok`` and a base64 warehouse line, or ``ProcessingFailed``."""
    d = decode_records(records)
    ok = _enrichable(d)
    d = (d.withColumn("_f_is_mobile", is_mobile(F.col("_f_browser")))
         .withColumn("_f_traffic_source_category", source_category(F.col("_f_traffic_source"))))
    line64 = F.regexp_replace(F.base64(F.encode(warehouse_line(d), "UTF-8")), r"[\r\n]", "")
    return d.select("record_id", F.when(ok, "Ok").otherwise("ProcessingFailed").alias("result"),
                    F.when(ok, line64).otherwise(F.col("data")).alias("data"))


def purchase_funnel(records: DataFrame) -> DataFrame:
    """Visitors who view a product, then fill the cart, then buy, by the day and source of their first product click.

    Each step is the visitor's first fitting click after the step before it, so
    three small minima per visitor replace a walk through all their clicks.
    """
    order = F.struct("arrived_at", "record_id")
    clicks = stage(clickstream_enrichment(records, "arrived_at").where(F.col("user_id").isNotNull()).select(
        "user_id", "event_type", order.alias("at"), "traffic_source_category").distinct(), "funnel-clicks")
    entered = clicks.where(F.col("event_type") == "product").groupBy("user_id").agg(F.min(F.struct("at", "traffic_source_category")).alias("entry"))

    def first_after(step: str, event: str, since: DataFrame, before: str) -> DataFrame:
        later = clicks.where(F.col("event_type") == event).select("user_id", "at").join(since, "user_id").where(F.col("at") > F.col(before))
        return later.groupBy("user_id").agg(F.min("at").alias(step))

    filled = first_after("filled", "cart", entered.select("user_id", F.col("entry.at").alias("entered")), "entered")
    bought = first_after("bought", "purchase", filled, "filled")
    visitors = entered.join(filled, "user_id", "left").join(bought, "user_id", "left")
    return (visitors.groupBy(F.to_date("entry.at.arrived_at").alias("view_date"), F.col("entry.traffic_source_category").alias("traffic_source_category"))
            .agg(F.count(F.lit(1)).alias("viewers"), F.count("filled").alias("carts"), F.count("bought").alias("purchases"))
            .withColumns({"cart_rate": F.col("carts") / F.col("viewers"), "purchase_rate": F.col("purchases") / F.col("viewers")}))


def purchase_funnel_from_tables(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return purchase_funnel(read_table(spark, base, "click_records"))


def purchase_history(order_items: DataFrame) -> DataFrame:
    """Spend per user: exact sum of non-null item prices."""
    return (order_items.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.sum(F.col("sale_price").cast("decimal(28,10)")).alias("spend")))


def offer_events(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded click events with an integer user id, and the quarantined rest."""
    d = decode_records(records).withColumn("_uid", F.col("_f_user_id").try_cast("bigint"))
    good = F.col("_ok") & F.col("_uid").isNotNull()
    events = d.where(good).select("record_id", F.col("_uid").alias("user_id"))
    return events, d.where(~good).select(*records.columns)


def discount_offers(events: DataFrame, history: DataFrame) -> DataFrame:
    """A 30 percent offer for every event whose user's whole-unit spend exceeds 100."""
    big = history.where(F.col("spend").cast("bigint") > SPEND_THRESHOLD).select("user_id")
    return events.join(big, "user_id").select("record_id", "user_id",
                                               F.lit(DISCOUNT_PERCENT).cast("int").alias("discount"))


# --- table-reading entry points -------------------------------------------------

def clickstream_enrichment_from_tables(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return clickstream_enrichment(read_table(spark, base, "click_records"))


def clickstream_transform_from_tables(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    return clickstream_transform(read_table(spark, base, "click_records"))


def discount_offers_batch_from_tables(spark: SparkSession, base: str) -> DataFrame:
    pin_utc(spark)
    events, _ = offer_events(read_table(spark, base, "click_records"))
    return discount_offers(events, purchase_history(read_table(spark, base, "order_items")))
