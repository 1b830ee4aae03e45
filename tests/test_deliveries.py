"""Deliveries to the warehouse tables: repeated, overlapping and stopped ones count once."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from cairn.plans.deliveries import DeliveredTables, delivery_totals
from cairn.session import fresh_dir

MAY, JUNE, JULY = (date(1997, month, 1) for month in (5, 6, 7))


@pytest.fixture
def delivered(spark):
    orders = spark.createDataFrame(
        [(1, MAY), (2, MAY), (3, JUNE), (3, JULY), (4, JULY), (5, None)], "o_orderkey long, delivery date")
    price, off = Decimal("10.00"), Decimal("0.10")
    lines = spark.createDataFrame(
        [(1, 1, price, off, MAY), (1, 1, price, off, MAY), (1, 2, price, off, MAY), (3, 1, price, off, JUNE),
         (3, 1, price, off, JULY), (5, 1, price, off, None)],
        "l_orderkey long, l_linenumber int, l_extendedprice decimal(15,2), l_discount decimal(15,2), delivery date")
    return DeliveredTables.create(f"{fresh_dir(spark, 'deliveries')}/tables", orders, lines), orders, lines


def _totals(tables):
    return sorted(tuple(r) for r in delivery_totals(tables).collect())


def _deliver(tables, orders, lines, *months):
    tables.deliver(*(rows.where(rows.delivery.isin(*months)) for rows in (orders, lines)))


EXPECTED = [(MAY, 2, 2, 1, Decimal("18.0000")), (JUNE, 1, 1, 0, Decimal("9.0000")), (JULY, 1, 0, 1, Decimal("0.0000"))]


def test_repeated_deliveries_change_nothing(delivered):
    tables, orders, lines = delivered
    assert _totals(tables) == [] and tables.table("orders").columns == orders.columns
    _deliver(tables, orders, lines, JUNE)
    first = tables.batches()
    _deliver(tables, orders, lines, MAY, JULY)
    assert _totals(tables) == EXPECTED
    held = tables.batches()
    assert held[:len(first)] == first
    _deliver(tables, orders, lines, MAY, JUNE, JULY)
    assert tables.batches() == held


def test_all_deliveries_at_once_give_the_same(delivered):
    tables, orders, lines = delivered
    tables.deliver(orders, lines)
    assert _totals(tables) == EXPECTED


def test_a_stopped_delivery_can_be_run_again(delivered, monkeypatch):
    tables, orders, lines = delivered
    _deliver(tables, orders, lines, JUNE)
    before = _totals(tables)

    def stop(*_):
        raise ConnectionError("stopped before the ledger")

    with monkeypatch.context() as broken:
        broken.setattr(type(orders), "groupBy", stop)
        with pytest.raises(ConnectionError):
            tables._write(orders.where("o_orderkey = 1"), lines.where("l_orderkey = 1"), lines)
    assert _totals(tables) == before and tables.table("orders").count() == 1
    _deliver(tables, orders, lines, MAY, JULY)
    assert _totals(tables) == EXPECTED
