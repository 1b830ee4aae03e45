"""Reports over a few rows whose results were worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from cairn.plans import reports
from cairn.sources.tables import WAREHOUSE_TABLES, Warehouse

D = date


def line(order, part, supplier, number, price, ship, *, late=False, quantity=10):
    return {"l_orderkey": order, "l_partkey": part, "l_suppkey": supplier, "l_linenumber": number,
            "l_quantity": Decimal(quantity), "l_extendedprice": Decimal(price), "l_discount": Decimal(0),
            "l_shipdate": ship, "l_commitdate": D(1996, 6, 1), "l_receiptdate": D(1996, 6, 2 if late else 1)}


@pytest.fixture(scope="module")
def warehouse(spark, tiny_folder):
    """Two nations, three suppliers, four customers, three parts and four orders.

    Supplier 1 is in Saudi Arabia, 2 in Canada and 3 in Brazil. Supplier 3 has complaints."""
    rows = {
        "region": [{"r_regionkey": 1, "r_name": "AMERICA"}, {"r_regionkey": 4, "r_name": "MIDDLE EAST"}],
        "nation": [{"n_nationkey": 2, "n_name": "BRAZIL", "n_regionkey": 1},
                   {"n_nationkey": 3, "n_name": "CANADA", "n_regionkey": 1},
                   {"n_nationkey": 20, "n_name": "SAUDI ARABIA", "n_regionkey": 4}],
        "supplier": [{"s_suppkey": k, "s_name": f"S{k}", "s_address": f"A{k}", "s_nationkey": n, "s_comment": c}
                     for k, n, c in ((1, 20, ""), (2, 3, None), (3, 2, "Customer has Complaints"))],
        "customer": [{"c_custkey": k, "c_nationkey": n} for k, n in ((1, 3), (2, 3), (3, 20), (4, 20))],
        "part": [{"p_partkey": 1, "p_name": "forest green", "p_brand": "Brand#11", "p_size": 9,
                  "p_type": "ECONOMY ANODIZED STEEL", "p_container": "MED BOX"},
                 {"p_partkey": 2, "p_name": "green forest", "p_brand": "Brand#45", "p_size": 9, "p_type": "PROMO TIN"},
                 {"p_partkey": 3, "p_name": "red", "p_brand": "Brand#11", "p_size": 8,
                  "p_type": "ECONOMY ANODIZED STEEL"}],
        "partsupp": [{"ps_partkey": p, "ps_suppkey": s, "ps_availqty": q}
                     for p, s, q in ((1, 1, 99), (1, 2, 6), (1, 3, 99), (2, 2, 99))],
        "orders": [{"o_orderkey": k, "o_custkey": c, "o_orderstatus": "F", "o_orderdate": day, "o_comment": text}
                   for k, c, day, text in ((1, 1, D(1995, 5, 1), "plain"), (2, 1, D(1996, 5, 1), "special big requests"),
                                           (3, 3, D(1996, 5, 1), "plain"), (4, 2, D(1996, 5, 1), "requests special"))],
        "lineitem": [line(1, 1, 1, 1, 100, D(1996, 1, 1), late=True), line(1, 1, 2, 2, 300, D(1994, 2, 1)),
                     line(2, 1, 3, 1, 50, D(1996, 3, 31)), line(2, 3, 2, 2, 150, D(1996, 4, 1), late=True),
                     line(3, 1, 3, 1, 900, D(1995, 1, 1), quantity=1), line(4, 2, 2, 1, 100, D(1996, 3, 1), late=True)],
    }
    tables = {}
    for name in WAREHOUSE_TABLES:
        schema = spark.read.parquet(f"{tiny_folder}/wh_{name}.parquet").schema
        tables[name] = spark.createDataFrame(
            [tuple(row.get(f.name) for f in schema) for row in rows[name]], schema)
    return Warehouse(**tables)


#: Parameters that make the reports below find something in these few rows.
PARAMETERS = {
    "volume_shipping": {"nation1": "CANADA", "nation2": "SAUDI ARABIA"},
    "small_quantity_revenue": {"brand": "Brand#11", "factor": Decimal("0.5"), "years": 2.0},
}

EXPECTED = {
    # Supplier 1 (Saudi Arabia) sent order 1 to Canada in 1996; no Canadian supplier sent any back.
    "volume_shipping": [("SAUDI ARABIA", "CANADA", 1996, 100.0)],
    # Part 1 has quantities 10, 10, 10 and 1: only the last is below half their mean of 7.75.
    "small_quantity_revenue": [(450.0,)],
    # 1995: nothing of 400 from Brazil. 1996: 50 of 200; order 3 is from another region.
    "market_share": [(1995, 0.0), (1996, 0.25)],
    # Customers 1, 2 and 3 have one order that counts, customer 4 none.
    "customer_distribution": [(1, 3), (0, 1)],
    # January to March 1996: suppliers 1 and 2 shipped 100 each, supplier 3 only 50.
    "top_supplier": [(1, "S1", "A1", None, 100.0), (2, "S2", "A2", None, 100.0)],
    # Of the suppliers of part 1, one has complaints; part 2 is of the excluded brand.
    "parts_supplier": [("Brand#11", "ECONOMY ANODIZED STEEL", 9, 2)],
    # Supplier 2 shipped 10 of part 1 in 1994 and holds 6, more than half of that.
    "part_promotion": [("S2", "A2")],
    # Order 1 has two suppliers, of which only supplier 1 was late.
    "waiting_suppliers": [("S1", 1)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(warehouse, name):
    found = [tuple(float(v) if isinstance(v, Decimal) else v for v in row)
             for row in getattr(reports, name)(warehouse, **PARAMETERS.get(name, {})).collect()]
    assert found == EXPECTED[name]
