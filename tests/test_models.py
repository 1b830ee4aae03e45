"""Held-out quality of the learned estimates on the small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from cairn.plans import models
from cairn.sources.tables import Warehouse


def test_late_delivery_separates_late_lines(spark, small_folder):
    fitted = models.late_delivery(Warehouse.from_folder(spark, small_folder))
    assert fitted.metrics["test_auc"] >= 0.9
    preds = fitted.predictions
    unlabelled = (spark.read.parquet(f"{small_folder}/wh_lineitem.parquet")
                  .where("l_receiptdate is null").select("l_orderkey", "l_linenumber").distinct())
    assert preds.count() == unlabelled.count()
    assert preds.where((F.col("p_late") < 0) | (F.col("p_late") > 1)).count() == 0


def test_speed_model_is_no_worse_than_class_medians(spark, small_folder):
    segments = spark.read.parquet(f"{small_folder}/segments.parquet")
    fitted = models.impute_speeds(segments)
    rows = models.speed_rows(segments).where("kmph is not null")
    train, test = rows.randomSplit([0.8, 0.2], seed=models.SEED)
    medians = train.groupBy("class").agg(F.percentile("kmph", 0.5).alias("m"))
    overall = train.agg(F.percentile("kmph", 0.5)).first()[0]
    baseline = test.join(medians, "class", "left").agg(
        F.avg(F.abs(F.coalesce("m", F.lit(overall)) - F.col("kmph")))).first()[0]
    assert fitted.metrics["test_mae"] <= baseline + 1e-9
    preds = fitted.predictions
    assert preds.where((F.col("predicted_kmph") < 5) | (F.col("predicted_kmph") > 130)).count() == 0
    assert preds.count() == models.speed_rows(segments).where("kmph is null").count() > 0
