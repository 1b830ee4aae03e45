"""Each warehouse report against its SQL statement, run by DuckDB on the same files."""

from __future__ import annotations

import pytest

from cairn.plans import reports, sql_text
from cairn.sources.tables import Warehouse
from tests.helpers import assert_same_rows, duckdb_over, rows_of_duck, rows_of_spark

ORDERED = {"pricing_summary", "min_cost_supplier", "shipping_priority", "returned_items",
           "large_volume_customer", "order_priority"}
#: Checked on hand-worked rows instead, in test_reports_by_hand.
BY_HAND = {"market_share", "customer_distribution", "top_supplier", "parts_supplier",
           "part_promotion", "waiting_suppliers", "volume_shipping", "small_quantity_revenue"}
WITH_SQL = [fn for fn in reports.REPORT_FUNCTIONS if fn.__name__ not in BY_HAND]


@pytest.mark.parametrize("fn", WITH_SQL, ids=lambda f: f.__name__)
def test_report_matches_sql(spark, small_folder, fn):
    wh = Warehouse.from_folder(spark, small_folder)
    actual = rows_of_spark(fn(wh))
    expected = rows_of_duck(duckdb_over(small_folder), sql_text(fn.__name__))
    assert_same_rows(actual, expected, ordered=fn.__name__ in ORDERED)


def test_reports_are_not_all_empty(spark, small_folder):
    wh = Warehouse.from_folder(spark, small_folder)
    empty = [fn.__name__ for fn in reports.REPORT_FUNCTIONS if fn(wh).limit(1).count() == 0]
    assert len(empty) <= 2, empty


def test_pricing_summary_types(spark, small_folder):
    df = reports.pricing_summary(Warehouse.from_folder(spark, small_folder))
    types = dict(df.dtypes)
    assert types["sum_qty"] == "decimal(25,2)"
    assert types["sum_disc_price"] == "decimal(38,4)"
    assert types["sum_charge"] == "decimal(38,6)"
    assert types["avg_qty"] == "double"
    assert types["count_order"] == "bigint"


def test_no_cartesian_product_in_reports(spark, small_folder):
    wh = Warehouse.from_folder(spark, small_folder)
    for fn in reports.REPORT_FUNCTIONS:
        plan = fn(wh)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan, fn.__name__
        assert "BroadcastNestedLoopJoin" not in plan, fn.__name__


def test_filters_reach_the_scan(spark, small_folder):
    df = reports.forecast_revenue(Warehouse.from_folder(spark, small_folder))
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")  # else the filters are cut off
    plan = df._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(l_shipdate" in pushed and "LessThan(l_shipdate" in pushed
    assert "ReadSchema: struct<l_quantity" in plan
