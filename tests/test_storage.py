"""Paths with and without a store, deliveries with odd lines, and tables that follow their source."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from cairn.plans import network, segments
from cairn.sources import storage
from cairn.streaming.incremental import drain, latest_table, latest_version_stream

HEADER = ("o_orderkey,o_custkey,o_orderstatus,o_totalprice,o_orderdate,o_orderpriority,o_clerk,"
          "o_shippriority,o_comment\n")


@pytest.mark.parametrize("store", ["", "file://"])
def test_stream_keeps_all_earlier_rows(spark, tiny_folder, tmp_path, store):
    rows = spark.read.parquet(f"{tiny_folder}/segments.parquet")
    rows.repartition(4).write.parquet(str(tmp_path / "in"))
    root = f"{store}{tmp_path}/table"
    drain(latest_version_stream(spark, f"{store}{tmp_path}/in", rows.schema, f"{store}{tmp_path}/progress", root))
    assert len(storage.complete_parts(spark, root, "v=")) == 4
    assert latest_table(spark, root).count() == rows.select("id").distinct().count()
    assert latest_table(spark, root, before=0) is None


def test_changed_segments_make_a_new_network(spark, small_folder, tiny_folder, tmp_path):
    target = tmp_path / "segments.parquet"
    shutil.copyfile(f"{tiny_folder}/segments.parquet", target)
    first = network.run_road_segments_clip(spark, str(tmp_path)).count()
    assert network.network_for(spark, str(tmp_path)) is network.network_for(spark, f"file://{tmp_path}")
    shutil.copyfile(f"{small_folder}/segments.parquet", target)
    assert network.run_road_segments_clip(spark, str(tmp_path)).count() > first


def test_newest_versions_of_two_folders_stay_apart(spark, small_folder, tiny_folder):
    for folder in (small_folder, tiny_folder):
        ids = spark.read.parquet(f"{folder}/segments.parquet").select("id").distinct().count()
        assert segments.run_segments_latest_version(spark, folder).count() == ids


def test_connectors_of_undecodable_lines_are_vertices(spark, tiny_folder):
    clipped = network.run_road_segments_clip(spark, tiny_folder).where("size(connectors) = 2").limit(1)
    broken = clipped.withColumn("geometry", F.lit(bytearray(b"no line")))
    assert network.road_vertices(broken).count() == network.road_vertices(clipped).count()
