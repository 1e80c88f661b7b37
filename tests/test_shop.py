import pytest

from flowyard.plans import shop
from tests.compare import assert_matches_sql

CASES = [
    (shop.orders_per_period_from_tables, shop.ORDERS_PER_PERIOD_SQL),
    (shop.orders_per_status_from_tables, shop.ORDERS_PER_STATUS_SQL),
    (shop.monthly_outstanding_from_tables, shop.MONTHLY_OUTSTANDING_SQL),
    (shop.customers_with_n_orders_from_tables, shop.CUSTOMERS_WITH_N_ORDERS_SQL),
    (shop.first_order_date_from_tables, shop.FIRST_ORDER_DATE_SQL),
    (shop.top_customers_from_tables, shop.TOP_CUSTOMERS_SQL),
    (shop.newest_orders_from_tables, shop.NEWEST_ORDERS_SQL),
    (shop.orders_in_period_from_tables, shop.ORDERS_IN_PERIOD_SQL),
    (shop.revenue_per_order_from_tables, shop.REVENUE_PER_ORDER_SQL),
    (shop.customer_order_value_from_tables, shop.CUSTOMER_ORDER_VALUE_SQL),
    (shop.rank_customers_from_tables, shop.RANK_CUSTOMERS_SQL),
    (shop.rank_products_from_tables, shop.RANK_PRODUCTS_SQL),
    (shop.cumulative_revenue_from_tables, shop.CUMULATIVE_REVENUE_SQL),
    (shop.top_product_per_category_from_tables, shop.TOP_PRODUCT_PER_CATEGORY_SQL),
    (shop.priciest_products_from_tables, shop.PRICIEST_PRODUCTS_SQL),
    (shop.product_sales_from_tables, shop.PRODUCT_SALES_SQL),
    (shop.revenue_by_status_from_tables, shop.REVENUE_BY_STATUS_SQL),
    (shop.order_detail_null_counts_from_tables, shop.ORDER_DETAIL_NULL_COUNTS_SQL),
    (shop.category_daily_kpis_from_tables, shop.CATEGORY_DAILY_KPIS_SQL),
    (shop.order_daily_kpis_from_tables, shop.ORDER_DAILY_KPIS_SQL),
    (shop.impute_price_by_category_from_tables, shop.IMPUTE_PRICE_BY_CATEGORY_SQL),
    (shop.orders_per_nation_from_tables, shop.ORDERS_PER_NATION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shop_reports_match_reference_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, base), base, sql)


def test_sample_orders_is_exact_and_repeatable(spark, sf001):
    a = shop.sample_orders_from_tables(spark, sf001)
    b = shop.sample_orders_from_tables(spark, sf001)
    assert a.count() == 1000
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    orders = spark.read.parquet(f"{sf001}/shop_orders.parquet")
    assert a.exceptAll(orders).count() == 0
    small = shop.sample_rows(orders.limit(7), 1000, 42)
    assert small.count() == 7


def test_cumulative_revenue_across_chunks(spark):
    rows = [(1, 10, 5.0), (1, 11, None), (1, 25, 2.0), (1, 26, None), (2, 3, None), (2, 40, 1.0), (1, 5, None)]
    df = spark.createDataFrame(rows, "order_id long, id long, sale_price double")
    got = {(r.order_id, r.id): r.running_revenue for r in shop.cumulative_revenue(df, chunk_ids=8).collect()}
    assert got == {(1, 5): None, (1, 10): 5.0, (1, 11): 5.0, (1, 25): 7.0, (1, 26): 7.0, (2, 3): None, (2, 40): 1.0}
