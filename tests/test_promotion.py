import os

import pytest

from flowyard.plans.profiling import SHOP_CONTRACTS
from flowyard.sources.promotion import move_file, promote_files, promoted_counts

ORDER = "order_id bigint, user_id bigint, status string, created_at string, num_of_item bigint"
PRODUCT = "id bigint, sku string, category string, name string, department string, cost double, retail_price double"


def _land(spark, scratch, name, delivery, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/landing/{name}/{delivery}")


def _files(folder):
    return sorted(os.path.relpath(d, folder) for d, _, names in os.walk(folder) if any(n.startswith("part-") for n in names))


def test_each_file_is_judged_and_moved_by_itself(spark, scratch):
    # Made-up order files for the test: clean, without an item count, without a column, with a mistyped one, and empty.
    good, bad = (2, 8, "Complete", "2024-13-45 00:00:00 UTC", 3), (1, 7, "Shipped", "2024-03-01 00:00:00 UTC", None)
    _land(spark, scratch, "shop_orders", "day=a b", [good, good], ORDER)
    _land(spark, scratch, "shop_orders", "day=b", [good, bad], ORDER)
    _land(spark, scratch, "shop_orders", "day=c", [good[:4]], ORDER.rsplit(",", 1)[0])
    _land(spark, scratch, "shop_orders", "day=d", [good], ORDER.replace("user_id bigint", "user_id int"))
    _land(spark, scratch, "shop_orders", "day=e", [], ORDER)
    _land(spark, scratch, "products", "all", [(1, "s", "c", "n", "d", 1.0, None)], PRODUCT)
    report = promote_files(spark, f"{scratch}/landing", f"{scratch}/valid", {n: SHOP_CONTRACTS[n] for n in ("shop_orders", "products")})
    rows = {r.place.split("/")[0]: r for r in report.collect()}
    assert {k: r.promoted for k, r in rows.items()} == {"day=a b": True, "day=b": False, "day=c": False, "day=d": False, "day=e": True, "all": True}
    assert (rows["day=a b"].rows, rows["day=a b"].bad_timestamps, rows["day=b"].null_integers, rows["day=e"].rows) == (2, 2, 1, 0)
    assert (rows["day=c"].missing_columns, rows["day=d"].type_mismatches) == ("num_of_item", "user_id")
    assert _files(f"{scratch}/valid/shop_orders") == ["day=a b", "day=e"] and _files(f"{scratch}/valid/products") == ["all"]
    assert _files(f"{scratch}/landing") == [f"shop_orders/day={d}" for d in "bcd"]
    assert {tuple(r) for r in promoted_counts(report).collect()} == {("shop_orders", 2, 5), ("products", 1, 1)}
    assert spark.read.parquet(f"{scratch}/valid/shop_orders/day=a b").count() == 2
    left = promote_files(spark, f"{scratch}/landing", f"{scratch}/valid", {n: SHOP_CONTRACTS[n] for n in ("shop_orders", "products")})
    assert left.count() == 3 and not left.where("promoted").count()


def test_a_file_never_replaces_another(spark, scratch):
    for name in ("a", "b"):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(name)
    with pytest.raises(FileExistsError):
        move_file(spark, f"{scratch}/a", f"{scratch}/b")
    assert open(f"{scratch}/b").read() == "b"
