"""Stock allotted to open order lines, against SQL and rows worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from cairn.plans import lake, sql_text
from cairn.plans.reports import pricing_summary
from cairn.plans.stock import allocate_stock
from cairn.sources.tables import Warehouse
from tests.helpers import assert_same_rows, duckdb_over, rows_of_duck, rows_of_spark


def test_allocation_matches_sql(spark, small_folder):
    actual = rows_of_spark(allocate_stock(Warehouse.from_folder(spark, small_folder)))
    assert_same_rows(actual, rows_of_duck(duckdb_over(small_folder), sql_text("stock_allocation")))
    assert actual


def test_older_orders_are_served_first(spark):
    lines = [(order, number, part, 1, Decimal(quantity), status) for order, number, part, quantity, status in (
        (1, 1, 7, 6, "O"), (1, 1, 7, 6, "O"),             # delivered twice
        (2, 1, 7, 5, "O"), (2, 2, 7, 5, "O"),             # an older order; both lines on one day
        (3, 1, 7, 9, "F"), (4, 1, 7, 1, "O"),             # shipped; without an order
        (5, 1, 8, 2, "O"), (5, 2, 9, 2, "O"))]            # negative stock; not listed
    wh = Warehouse(**dict.fromkeys(("region", "nation", "supplier", "customer", "part"))
                   | {"lineitem": spark.createDataFrame(
                       lines, "l_orderkey long, l_linenumber int, l_partkey long, l_suppkey long, "
                              "l_quantity decimal(15,2), l_linestatus string"),
                      "orders": spark.createDataFrame(
                          [(1, date(1997, 5, 2)), (2, date(1997, 5, 1)), (3, date(1997, 1, 1)), (5, date(1997, 1, 1))],
                          "o_orderkey long, o_orderdate date"),
                      "partsupp": spark.createDataFrame(
                          [(7, 1, 13), (8, 1, -4)], "ps_partkey long, ps_suppkey long, ps_availqty int")})
    got = {tuple(map(int, row)) for row in allocate_stock(wh).collect()}
    assert got == {(2, 1, 5, 0), (2, 2, 5, 0), (1, 1, 3, 3), (4, 1, 0, 1), (5, 1, 0, 2), (5, 2, 0, 2)}


def test_failed_checks_stop_the_reports(spark, small_folder):
    wh = Warehouse.from_folder(spark, small_folder)
    found = {r.check_name: r.violations for r in lake.key_integrity(wh).collect()}
    clean = tuple(name for name, violations in found.items() if not violations)
    assert clean and pricing_summary(lake.checked_warehouse(wh, clean)).count() == 4
    with pytest.raises(ValueError, match=f"line_repeated={found['line_repeated']}"):
        lake.checked_warehouse(wh, ("line_repeated",))
