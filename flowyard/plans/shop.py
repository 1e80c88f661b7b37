"""Web shop reports: order counts, revenue, rankings and daily KPIs.

Inputs are the raw ``shop_orders``, ``order_items`` and ``products`` feeds.
Order times are text such as ``2024-03-01 00:37:13.117170 UTC``; the reports
parse them strictly and leave out rows that do not parse. Item-level facts are
pre-aggregated per order before joining orders, and the bounded product
catalogue is broadcast behind a size check because item rows are skewed
toward popular products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowyard.functions.times import parse_seconds, parse_utc_text, strip_utc_suffix
from flowyard.operators.joins import bounded_broadcast
from flowyard.operators.ranking import global_rank, rows_at_max, top_k, top_k_distinct
from flowyard.session import pin_utc, read_table

OUTSTANDING_STATUSES = ("Processing", "Shipped")


def parsed_orders(orders: DataFrame) -> DataFrame:
    """Orders with ``created_ts``: ``created_at`` parsed, NULL when it does not parse."""
    return orders.withColumn("created_ts", parse_utc_text("created_at"))


def kpi_order_date(created_at) -> F.Column:
    """Order date for the daily KPIs: only whole-second ``... UTC`` times have one."""
    return F.to_date(parse_seconds(strip_utc_suffix(created_at)))


def money_sum(c) -> F.Column:
    """Exact sum of money values (as decimals), returned as a double.

    Summing doubles gives results that depend on the order of addition, so
    equal totals could rank differently from run to run; an exact decimal sum
    converted once is the same everywhere.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast("decimal(28,10)")).cast("double")


def orders_per_period(orders: DataFrame) -> DataFrame:
    """Order rows per calendar day, month, year and English weekday."""
    ts = parsed_orders(orders).where(F.col("created_ts").isNotNull()).select("created_ts")
    grains = F.array(
        F.struct(F.lit("day").alias("grain"), F.date_format("created_ts", "yyyy-MM-dd").alias("period")),
        F.struct(F.lit("month").alias("grain"), F.date_format("created_ts", "yyyy-MM").alias("period")),
        F.struct(F.lit("year").alias("grain"), F.date_format("created_ts", "yyyy").alias("period")),
        F.struct(F.lit("weekday").alias("grain"), F.date_format("created_ts", "EEEE").alias("period")))
    return (ts.select(F.inline(grains)).groupBy("grain", "period")
            .agg(F.count(F.lit(1)).alias("orders")))


def orders_per_status(orders: DataFrame) -> DataFrame:
    """Order rows per exact status value (NULL is its own group)."""
    return orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))


def item_totals(items: DataFrame) -> DataFrame:
    """Per order: sum of non-null item prices (NULL if none) and item rows."""
    return (items.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.sum(F.col("sale_price").cast("decimal(28,10)")).alias("item_revenue"),
                 F.count(F.lit(1)).alias("item_rows")))


def monthly_outstanding(orders: DataFrame, items: DataFrame,
                        statuses: tuple[str, ...] = OUTSTANDING_STATUSES) -> DataFrame:
    """Per month with parsed orders: item revenue of orders in ``statuses`` (0 if none)."""
    o = (parsed_orders(orders).where(F.col("created_ts").isNotNull())
         .select("order_id", "status", F.date_format("created_ts", "yyyy-MM").alias("month")))
    amounts = o.join(item_totals(items), "order_id", "left")
    return (amounts.groupBy("month")
            .agg(F.coalesce(money_sum(F.when(F.col("status").isin(*statuses), F.col("item_revenue"))),
                            F.lit(0.0)).alias("outstanding")))


def orders_per_customer(orders: DataFrame) -> DataFrame:
    """Distinct non-null orders per non-null customer."""
    return (orders.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count_distinct("order_id").alias("orders")))


def customers_with_n_orders(orders: DataFrame, n: int = 3) -> DataFrame:
    """Customers who placed exactly ``n`` distinct orders."""
    return orders_per_customer(orders).where(F.col("orders") == n)


def first_order_date(orders: DataFrame) -> DataFrame:
    """Each customer's earliest parsed order time and that order (ties: smallest id)."""
    o = parsed_orders(orders).where(F.col("created_ts").isNotNull() & F.col("user_id").isNotNull())
    return (o.groupBy("user_id")
            .agg(F.min("created_ts").alias("first_order_at"),
                 F.min_by("order_id", F.struct("created_ts", "order_id")).alias("first_order_id")))


def top_customers(orders: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` customers with most orders (ties: smaller user id), numbered 1..k."""
    ranked = top_k(orders_per_customer(orders), [F.desc("orders"), F.asc("user_id")], k)
    return ranked.select("position", "user_id", "orders")


def newest_orders(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recent distinct order rows, numbered 1..k."""
    o = (parsed_orders(orders).where(F.col("created_ts").isNotNull())
         .select("order_id", "user_id", "status", "created_at", "num_of_item", "created_ts"))
    ranked = top_k_distinct(o, [F.desc("created_ts"), F.desc("order_id"), F.asc("user_id"), F.asc("status"),
                       F.asc("created_at"), F.asc("num_of_item")], k)
    return ranked.select("position", "order_id", "user_id", "status",
                         F.col("created_ts").alias("created_at"))


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by a seeded row hash.

    The hash depends only on the row's values and the seed, so the choice does
    not depend on partitioning; equal rows are interchangeable.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.orderBy(key, *[F.asc_nulls_first(c) for c in df.columns]).limit(n)


def sample_orders(orders: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    return sample_rows(orders, n, seed)


def orders_in_period(orders: DataFrame, month: str = "2024-03",
                     statuses: tuple[str, ...] = ("Complete", "Shipped"),
                     customer: int | None = None) -> DataFrame:
    """Orders created in ``month`` (UTC) with an exact status in ``statuses``."""
    start = F.to_timestamp(F.lit(month + "-01 00:00:00"))
    o = parsed_orders(orders).where(
        (F.col("created_ts") >= start) & (F.col("created_ts") < F.add_months(start, 1).cast("timestamp"))
        & F.col("status").isin(*statuses))
    if customer is not None:
        o = o.where(F.col("user_id") == customer)
    return o.select("order_id", "user_id", "status", F.col("created_ts").alias("created_at"), "num_of_item")


def revenue_per_order(items: DataFrame) -> DataFrame:
    """Per order: exact two-place item revenue, cheapest item price and item rows."""
    return (items.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.sum(F.col("sale_price").cast("decimal(18,2)")).cast("decimal(20,2)").alias("revenue"),
                 F.min("sale_price").alias("min_item_price"),
                 F.count(F.lit(1)).alias("item_count")))


def customer_order_value(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer (the order's user): spend, distinct orders and spend per order."""
    per_order = item_totals(items)
    o = orders.where(F.col("user_id").isNotNull()).select("order_id", "user_id")
    return (o.join(per_order, "order_id").groupBy("user_id")
            .agg(money_sum("item_revenue").alias("spend"), F.count_distinct("order_id").alias("orders"))
            .withColumn("avg_order_value", F.col("spend") / F.col("orders")))


def rank_customers(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Dense rank of customers by spend, largest first; NULL spend last."""
    spend = customer_order_value(orders, items).select("user_id", "spend")
    return global_rank(spend, "spend", "spend_rank", dense=True).select("user_id", "spend", "spend_rank")


def product_revenue(items: DataFrame) -> DataFrame:
    return (items.where(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(money_sum("sale_price").alias("revenue")))


def rank_products(items: DataFrame) -> DataFrame:
    """Rank of every product id by item revenue, largest first; NULL revenue last."""
    return global_rank(product_revenue(items), "revenue", "revenue_rank").select(
        "product_id", "revenue", "revenue_rank")


def cumulative_revenue(items: DataFrame, chunk_ids: int = 1 << 16) -> DataFrame:
    """Running item revenue within each order, items ordered by id then price (NULL first).

    The running sum is NULL until the first priced item. To keep one huge
    order from running in a single task, each order is cut into chunks of
    ``chunk_ids`` consecutive item ids: rows get a running sum within their
    chunk, chunk totals are summed over the (much smaller) chunk summaries to
    give each chunk a carry-in, and the two are added.
    """
    rows = (items.where(F.col("order_id").isNotNull() & F.col("id").isNotNull())
            .select("order_id", "id", "sale_price")
            .withColumn("_chunk", F.floor(F.col("id") / F.lit(chunk_ids))))
    w = (Window.partitionBy("order_id", "_chunk").orderBy(F.asc("id"), F.asc_nulls_first("sale_price"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = rows.withColumn("_local", F.sum("sale_price").over(w))
    chunks = rows.groupBy("order_id", "_chunk").agg(F.sum("sale_price").alias("_total"))
    cw = Window.partitionBy("order_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select("order_id", "_chunk", F.sum("_total").over(cw).alias("_carry"))
    out = local.join(carry, ["order_id", "_chunk"], "left")
    running = F.when(F.col("_local").isNull() & F.col("_carry").isNull(), F.lit(None).cast("double")) \
        .otherwise(F.coalesce("_local", F.lit(0.0)) + F.coalesce("_carry", F.lit(0.0)))
    return out.select("order_id", "id", "sale_price", running.alias("running_revenue"))


def _catalogue(products: DataFrame, *cols: str) -> DataFrame:
    return bounded_broadcast(products.select(F.col("id").alias("product_id"), *cols))


def top_product_per_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category, every product whose revenue equals the category's best."""
    rev = (items.select("product_id", "sale_price").join(_catalogue(products, "category", "name"), "product_id")
           .where(F.col("category").isNotNull())
           .groupBy("category", "product_id", "name").agg(money_sum("sale_price").alias("revenue")))
    best = rev.groupBy("category").agg(F.max("revenue").alias("best"))
    return (rev.join(best, "category").where(F.col("revenue") == F.col("best"))
            .select("category", "product_id", "name", "revenue"))


def priciest_products(products: DataFrame) -> DataFrame:
    """All product rows at the maximum retail price."""
    return rows_at_max(products, "retail_price")


def product_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Units (item rows) per product name, largest first, then by name."""
    return (items.select("product_id").join(_catalogue(products, "name"), "product_id")
            .where(F.col("name").isNotNull()).groupBy("name")
            .agg(F.count(F.lit(1)).alias("units_sold"))
            .orderBy(F.desc("units_sold"), F.asc("name")))


def revenue_by_status(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Item revenue per order status; each order row counts its items once."""
    return (orders.select("order_id", "status").join(item_totals(items), "order_id")
            .groupBy("status").agg(money_sum("item_revenue").alias("revenue")))


def order_detail_null_counts(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Null counts per column of orders FULL JOIN items FULL JOIN products.

    The second full join would be skewed on popular products and cannot be
    broadcast, so it is never materialised: both sides are reduced to one row
    per product key with row and null counts, and the joined table's counts
    follow from multiplying matched groups (an unmatched side counts as one
    all-null row).
    """
    o = orders.select(*[F.col(c).alias("orders_" + c) for c in orders.columns])
    i = items.select(*[F.col(c).alias("items_" + c) for c in items.columns])
    p = products.select(*[F.col(c).alias("products_" + c) for c in products.columns])
    j1 = o.join(i, F.col("orders_order_id") == F.col("items_order_id"), "full")
    left_cols, right_cols = j1.columns, p.columns
    a = j1.groupBy("items_product_id").agg(
        F.count(F.lit(1)).alias("_na"),
        *[F.count_if(F.col(c).isNull()).alias("_la_" + c) for c in left_cols])
    a = a.withColumnRenamed("items_product_id", "_ka")
    b = p.groupBy("products_id").agg(
        F.count(F.lit(1)).alias("_nb"),
        *[F.count_if(F.col(c).isNull()).alias("_lb_" + c) for c in right_cols])
    b = b.withColumnRenamed("products_id", "_kb")
    c = a.join(b, F.col("_ka") == F.col("_kb"), "full")
    na, nb = F.coalesce("_na", F.lit(1)), F.coalesce("_nb", F.lit(1))
    sums = [F.sum(na * nb).alias("total_rows")]
    sums += [F.sum(F.coalesce("_la_" + x, F.lit(1)) * nb).alias(x) for x in left_cols]
    sums += [F.sum(na * F.coalesce("_lb_" + x, F.lit(1))).alias(x) for x in right_cols]
    wide = c.agg(*sums)
    names = left_cols + right_cols
    return wide.select(F.inline(F.array(*[F.struct(F.lit(x).alias("column_name"),
                                                   F.col(x).alias("null_count"),
                                                   F.col("total_rows").alias("total_rows"))
                                          for x in names])))


def _kpi_rows(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    o = (orders.withColumn("order_date", kpi_order_date("created_at"))
         .where(F.col("order_date").isNotNull())
         .select("order_id", F.col("user_id").alias("order_user_id"),
                 F.col("status").alias("order_status"), "num_of_item", "order_date"))
    i = items.select("order_id", "product_id", "sale_price")
    return o.join(i, "order_id").join(_catalogue(products, "category"), "product_id")


def category_daily_kpis(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order date and category: revenue, mean item price and returned-order share.

    Revenue multiplies each item price by the order's ``num_of_item`` (the
    order count repeated per item, as the KPI is defined).
    """
    rows = _kpi_rows(orders, items, products).where(F.col("category").isNotNull())
    returned = F.when(F.col("order_status") == "Returned", F.col("order_id"))
    return (rows.groupBy("order_date", "category")
            .agg(F.sum(F.col("sale_price") * F.col("num_of_item")).alias("daily_revenue"),
                 F.avg("sale_price").alias("avg_order_value"),
                 (F.count_distinct(returned) / F.count_distinct("order_id")).alias("avg_return_rate")))


def order_daily_kpis(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order date: orders, revenue, items sold, return rate and customers."""
    rows = _kpi_rows(orders, items, products)
    returned = F.when(F.col("order_status") == "Returned", F.col("order_id"))
    return (rows.groupBy("order_date")
            .agg(F.count_distinct("order_id").alias("total_orders"),
                 F.sum(F.col("sale_price") * F.col("num_of_item")).alias("total_revenue"),
                 F.sum("num_of_item").alias("total_items_sold"),
                 F.count_distinct(returned).alias("_returned"),
                 F.count_distinct("order_user_id").alias("unique_customers"))
            .select("order_date", "total_orders", "total_revenue", "total_items_sold",
                    (F.col("_returned") / F.col("total_orders")).alias("return_rate"),
                    "unique_customers"))


def impute_price_by_category(products: DataFrame) -> DataFrame:
    """Fill a missing retail price with the mean price of its exact category."""
    means = (products.where(F.col("category").isNotNull()).groupBy("category")
             .agg(F.avg("retail_price").alias("_mean")))
    return (products.join(bounded_broadcast(means), "category", "left")
            .select("id", "category", F.coalesce("retail_price", "_mean").alias("retail_price")))


def orders_per_nation(nation: DataFrame, customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders per customer nation, nations without orders included with 0."""
    per_cust = orders.groupBy("o_custkey").agg(F.count("o_orderkey").alias("_n"))
    cust = customer.select("c_custkey", "c_nationkey").join(
        per_cust, F.col("c_custkey") == F.col("o_custkey"), "left")
    per_nation = cust.groupBy("c_nationkey").agg(F.sum("_n").alias("_n"))
    return (nation.join(per_nation, F.col("n_nationkey") == F.col("c_nationkey"), "left")
            .groupBy("n_nationkey", "n_name").agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orders")))


# --- table-reading entry points -------------------------------------------------

def _t(spark, base, *names):
    pin_utc(spark)
    return [read_table(spark, base, n) for n in names]


def orders_per_period_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return orders_per_period(*_t(spark, base, "shop_orders"))


def orders_per_status_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return orders_per_status(*_t(spark, base, "shop_orders"))


def monthly_outstanding_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return monthly_outstanding(*_t(spark, base, "shop_orders", "order_items"))


def customers_with_n_orders_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return customers_with_n_orders(*_t(spark, base, "shop_orders"), n=3)


def first_order_date_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return first_order_date(*_t(spark, base, "shop_orders"))


def top_customers_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return top_customers(*_t(spark, base, "shop_orders"))


def newest_orders_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return newest_orders(*_t(spark, base, "shop_orders"))


def sample_orders_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return sample_orders(*_t(spark, base, "shop_orders"))


def orders_in_period_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return orders_in_period(*_t(spark, base, "shop_orders"))


def revenue_per_order_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return revenue_per_order(*_t(spark, base, "order_items"))


def customer_order_value_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return customer_order_value(*_t(spark, base, "shop_orders", "order_items"))


def rank_customers_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return rank_customers(*_t(spark, base, "shop_orders", "order_items"))


def rank_products_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return rank_products(*_t(spark, base, "order_items"))


def cumulative_revenue_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return cumulative_revenue(*_t(spark, base, "order_items"))


def top_product_per_category_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return top_product_per_category(*_t(spark, base, "order_items", "products"))


def priciest_products_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return priciest_products(*_t(spark, base, "products"))


def product_sales_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return product_sales(*_t(spark, base, "order_items", "products"))


def revenue_by_status_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return revenue_by_status(*_t(spark, base, "shop_orders", "order_items"))


def order_detail_null_counts_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return order_detail_null_counts(*_t(spark, base, "shop_orders", "order_items", "products"))


def category_daily_kpis_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return category_daily_kpis(*_t(spark, base, "shop_orders", "order_items", "products"))


def order_daily_kpis_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return order_daily_kpis(*_t(spark, base, "shop_orders", "order_items", "products"))


def impute_price_by_category_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return impute_price_by_category(*_t(spark, base, "products"))


def orders_per_nation_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return orders_per_nation(*_t(spark, base, "nation", "customer", "orders"))


# --- reference SQL (DuckDB) stating what the reports return ---------------------

_PARSED_ORDERS_SQL = """
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(created_at, ' UTC$', ''),
                                        '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
            THEN try_strptime(regexp_replace(created_at, ' UTC$', ''),
                              ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS ts
  FROM shop_orders
)"""

ORDERS_PER_PERIOD_SQL = "WITH" + _PARSED_ORDERS_SQL + """
SELECT 'day' AS grain, strftime(ts, '%Y-%m-%d') AS period, count(*) AS orders FROM parsed WHERE ts IS NOT NULL GROUP BY 2
UNION ALL SELECT 'month', strftime(ts, '%Y-%m'), count(*) FROM parsed WHERE ts IS NOT NULL GROUP BY 2
UNION ALL SELECT 'year', strftime(ts, '%Y'), count(*) FROM parsed WHERE ts IS NOT NULL GROUP BY 2
UNION ALL SELECT 'weekday', strftime(ts, '%A'), count(*) FROM parsed WHERE ts IS NOT NULL GROUP BY 2
"""

ORDERS_PER_STATUS_SQL = "SELECT status, count(*) AS orders FROM shop_orders GROUP BY status"

MONTHLY_OUTSTANDING_SQL = "WITH" + _PARSED_ORDERS_SQL + """,
by_month AS (
  SELECT strftime(p.ts, '%Y-%m') AS month, CAST(sum(CAST(i.sale_price AS DECIMAL(28,10))) AS DOUBLE) AS s
  FROM parsed p JOIN order_items i ON p.order_id = i.order_id
  WHERE p.ts IS NOT NULL AND p.status IN ('Processing', 'Shipped') GROUP BY 1
)
SELECT m.month, coalesce(b.s, 0.0) AS outstanding
FROM (SELECT DISTINCT strftime(ts, '%Y-%m') AS month FROM parsed WHERE ts IS NOT NULL) m
LEFT JOIN by_month b USING (month)
"""

CUSTOMERS_WITH_N_ORDERS_SQL = """
SELECT user_id, count(DISTINCT order_id) AS orders FROM shop_orders
WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(DISTINCT order_id) = 3
"""

FIRST_ORDER_DATE_SQL = "WITH" + _PARSED_ORDERS_SQL + """
SELECT user_id, min(ts) AS first_order_at, arg_min(order_id, (ts, order_id)) AS first_order_id
FROM parsed WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id
"""

TOP_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY orders DESC, user_id) AS INTEGER) AS position, user_id, orders
FROM (SELECT user_id, count(DISTINCT order_id) AS orders FROM shop_orders
      WHERE user_id IS NOT NULL GROUP BY user_id)
ORDER BY orders DESC, user_id LIMIT 5
"""

NEWEST_ORDERS_SQL = "WITH" + _PARSED_ORDERS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY ts DESC, order_id DESC) AS INTEGER) AS position,
       order_id, user_id, status, ts AS created_at
FROM (SELECT DISTINCT order_id, user_id, status, created_at, num_of_item, ts FROM parsed WHERE ts IS NOT NULL)
ORDER BY ts DESC, order_id DESC LIMIT 10
"""

ORDERS_IN_PERIOD_SQL = "WITH" + _PARSED_ORDERS_SQL + """
SELECT order_id, user_id, status, ts AS created_at, num_of_item FROM parsed
WHERE ts >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND ts < TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND status IN ('Complete', 'Shipped')
"""

REVENUE_PER_ORDER_SQL = """
SELECT order_id, CAST(sum(CAST(sale_price AS DECIMAL(18,2))) AS DECIMAL(20,2)) AS revenue,
       min(sale_price) AS min_item_price, count(*) AS item_count
FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
"""

CUSTOMER_ORDER_VALUE_SQL = """
SELECT o.user_id, CAST(sum(CAST(i.sale_price AS DECIMAL(28,10))) AS DOUBLE) AS spend,
       count(DISTINCT o.order_id) AS orders,
       CAST(sum(CAST(i.sale_price AS DECIMAL(28,10))) AS DOUBLE) / count(DISTINCT o.order_id) AS avg_order_value
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
WHERE o.user_id IS NOT NULL GROUP BY o.user_id
"""

RANK_CUSTOMERS_SQL = """
SELECT user_id, spend, CAST(dense_rank() OVER (ORDER BY spend DESC NULLS LAST) AS INTEGER) AS spend_rank
FROM (SELECT o.user_id, CAST(sum(CAST(i.sale_price AS DECIMAL(28,10))) AS DOUBLE) AS spend
      FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
      WHERE o.user_id IS NOT NULL GROUP BY o.user_id)
"""

RANK_PRODUCTS_SQL = """
SELECT product_id, revenue, CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (SELECT product_id, CAST(sum(CAST(sale_price AS DECIMAL(28,10))) AS DOUBLE) AS revenue FROM order_items
      WHERE product_id IS NOT NULL GROUP BY product_id)
"""

CUMULATIVE_REVENUE_SQL = """
SELECT order_id, id, sale_price,
       sum(sale_price) OVER (PARTITION BY order_id ORDER BY id, sale_price NULLS FIRST
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM order_items WHERE order_id IS NOT NULL AND id IS NOT NULL
"""

TOP_PRODUCT_PER_CATEGORY_SQL = """
WITH rev AS (
  SELECT p.category, i.product_id, p.name, CAST(sum(CAST(i.sale_price AS DECIMAL(28,10))) AS DOUBLE) AS revenue
  FROM order_items i JOIN products p ON i.product_id = p.id
  WHERE p.category IS NOT NULL GROUP BY ALL
)
SELECT category, product_id, name, revenue FROM rev r
WHERE revenue = (SELECT max(revenue) FROM rev x WHERE x.category = r.category)
"""

PRICIEST_PRODUCTS_SQL = "SELECT * FROM products WHERE retail_price = (SELECT max(retail_price) FROM products)"

PRODUCT_SALES_SQL = """
SELECT p.name, count(*) AS units_sold FROM order_items i JOIN products p ON i.product_id = p.id
WHERE p.name IS NOT NULL GROUP BY p.name
"""

REVENUE_BY_STATUS_SQL = """
SELECT o.status, CAST(sum(CAST(i.sale_price AS DECIMAL(28,10))) AS DOUBLE) AS revenue
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id GROUP BY o.status
"""

ORDER_DETAIL_NULL_COUNTS_SQL = """
WITH j AS (
  SELECT o.order_id AS orders_order_id, o.user_id AS orders_user_id, o.status AS orders_status,
         o.created_at AS orders_created_at, o.num_of_item AS orders_num_of_item,
         i.id AS items_id, i.order_id AS items_order_id, i.user_id AS items_user_id,
         i.product_id AS items_product_id, i.status AS items_status, i.created_at AS items_created_at,
         i.sale_price AS items_sale_price,
         p.id AS products_id, p.sku AS products_sku, p.cost AS products_cost, p.category AS products_category,
         p.name AS products_name, p.retail_price AS products_retail_price, p.department AS products_department
  FROM shop_orders o FULL JOIN order_items i ON o.order_id = i.order_id
  FULL JOIN products p ON i.product_id = p.id
)
SELECT column_name, null_count, (SELECT count(*) FROM j) AS total_rows FROM (
  UNPIVOT (SELECT count(*) - count(orders_order_id) AS orders_order_id,
                  count(*) - count(orders_user_id) AS orders_user_id,
                  count(*) - count(orders_status) AS orders_status,
                  count(*) - count(orders_created_at) AS orders_created_at,
                  count(*) - count(orders_num_of_item) AS orders_num_of_item,
                  count(*) - count(items_id) AS items_id,
                  count(*) - count(items_order_id) AS items_order_id,
                  count(*) - count(items_user_id) AS items_user_id,
                  count(*) - count(items_product_id) AS items_product_id,
                  count(*) - count(items_status) AS items_status,
                  count(*) - count(items_created_at) AS items_created_at,
                  count(*) - count(items_sale_price) AS items_sale_price,
                  count(*) - count(products_id) AS products_id,
                  count(*) - count(products_sku) AS products_sku,
                  count(*) - count(products_cost) AS products_cost,
                  count(*) - count(products_category) AS products_category,
                  count(*) - count(products_name) AS products_name,
                  count(*) - count(products_retail_price) AS products_retail_price,
                  count(*) - count(products_department) AS products_department FROM j)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count)
"""

_KPI_ROWS_SQL = """
kpi AS (
  SELECT o.order_id, o.user_id AS order_user_id, o.status AS order_status, o.num_of_item,
         CAST(try_strptime(regexp_replace(o.created_at, ' UTC$', ''), '%Y-%m-%d %H:%M:%S') AS DATE) AS order_date,
         i.sale_price, p.category
  FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id JOIN products p ON i.product_id = p.id
  WHERE regexp_full_match(regexp_replace(o.created_at, ' UTC$', ''), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
    AND try_strptime(regexp_replace(o.created_at, ' UTC$', ''), '%Y-%m-%d %H:%M:%S') IS NOT NULL
)"""

CATEGORY_DAILY_KPIS_SQL = "WITH" + _KPI_ROWS_SQL + """
SELECT order_date, category, sum(sale_price * num_of_item) AS daily_revenue,
       avg(sale_price) AS avg_order_value,
       count(DISTINCT CASE WHEN order_status = 'Returned' THEN order_id END) / count(DISTINCT order_id)
         AS avg_return_rate
FROM kpi WHERE category IS NOT NULL GROUP BY order_date, category
"""

ORDER_DAILY_KPIS_SQL = "WITH" + _KPI_ROWS_SQL + """
SELECT order_date, count(DISTINCT order_id) AS total_orders,
       sum(sale_price * num_of_item) AS total_revenue, CAST(sum(num_of_item) AS BIGINT) AS total_items_sold,
       count(DISTINCT CASE WHEN order_status = 'Returned' THEN order_id END) / count(DISTINCT order_id)
         AS return_rate,
       count(DISTINCT order_user_id) AS unique_customers
FROM kpi GROUP BY order_date
"""

IMPUTE_PRICE_BY_CATEGORY_SQL = """
SELECT p.id, p.category, coalesce(p.retail_price, m.mean) AS retail_price
FROM products p LEFT JOIN (SELECT category, avg(retail_price) AS mean FROM products
                           WHERE category IS NOT NULL GROUP BY category) m ON p.category = m.category
"""

ORDERS_PER_NATION_SQL = """
SELECT n.n_nationkey, n.n_name, count(o.o_orderkey) AS orders
FROM nation n LEFT JOIN customer c ON c.c_nationkey = n.n_nationkey
LEFT JOIN orders o ON o.o_custkey = c.c_custkey GROUP BY n.n_nationkey, n.n_name
"""
