"""Jobs with a SQL statement of their result, compared on the small tables."""

from __future__ import annotations

from cairn.plans import approx, lake, segments, sql_text
from cairn.sources.tables import Warehouse
from tests.helpers import assert_same_rows, duckdb_over, rows_of_duck, rows_of_spark


def test_speed_matches_sql(spark, small_folder):
    actual = rows_of_spark(segments.speeds(spark.read.parquet(f"{small_folder}/segments.parquet")))
    expected = rows_of_duck(duckdb_over(small_folder), sql_text("segment_speed_kmph"))
    assert_same_rows(actual, expected)


def test_key_integrity_matches_sql(spark, small_folder):
    actual = rows_of_spark(lake.key_integrity(Warehouse.from_folder(spark, small_folder)))
    expected = rows_of_duck(duckdb_over(small_folder), sql_text("key_integrity"))
    assert_same_rows(actual, expected)
    assert dict(actual)["line_repeated"] > 0


def test_heavy_parts_matches_sql(spark, small_folder):
    actual = rows_of_spark(approx.heavy_parts(Warehouse.from_folder(spark, small_folder)))
    expected = rows_of_duck(duckdb_over(small_folder), sql_text("heavy_parts"))
    assert_same_rows(actual, expected)
    assert actual


def test_connector_reconcile_matches_sql(spark, small_folder):
    actual = rows_of_spark(segments.reconcile_connectors(
        spark.read.parquet(f"{small_folder}/segments.parquet"),
        spark.read.parquet(f"{small_folder}/connectors.parquet")))
    expected = rows_of_duck(duckdb_over(small_folder), sql_text("connector_reconcile"))
    assert_same_rows(actual, expected)
    assert {r[1] for r in actual} == {"missing", "unused"}


def test_grid_cells_match_sql(spark, small_folder):
    cells = segments.with_grid_cells(spark.read.parquet(f"{small_folder}/segments.parquet"))
    actual = rows_of_spark(cells.select("id", "version", "cell_x", "cell_y"))
    expected = rows_of_duck(duckdb_over(small_folder), sql_text("segment_cells"))
    assert_same_rows(actual, expected)


def test_warehouse_load_counts_match_sql(spark, small_folder):
    actual = rows_of_spark(lake.load_warehouse(spark, Warehouse.from_folder(spark, small_folder),
                                               "warehouse_copy"))
    expected = rows_of_duck(duckdb_over(small_folder), sql_text("warehouse_counts"))
    assert_same_rows(actual, expected)
