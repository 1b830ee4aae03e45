"""Learned estimates: speeds for roads without a limit, and late-delivery risk.

Both train with Spark ML on a seeded random 80% of the labelled rows and keep
the other 20% to measure the model against a simple baseline; the fitted model
then scores the unlabelled rows. Everything runs as distributed DataFrame work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions import roads
from cairn.operators.relational import latest_by_key
from cairn.session import fresh_dir
from cairn.sources import storage
from cairn.sources.tables import Warehouse, read_table

SEED = 42


@dataclass(frozen=True)
class Fitted:
    """Predictions for the unlabelled rows and the held-out quality figures."""

    predictions: DataFrame
    metrics: dict


# ---------------------------------------------------------------------------
# Road speeds


def speed_rows(segments: DataFrame) -> DataFrame:
    """Newest version of each road segment with its km/h label (NULL when not usable)."""
    used = segments.select("id", "version", "subtype", "class", "speed_limits")
    latest = latest_by_key(used, "id").where(F.col("subtype") == "road")
    value = roads.first_speed_value()
    label = F.when(value > 0, roads.speed_kmph().cast("double"))
    return latest.select("id", "class", label.alias("kmph"))


MEDIAN_ACCURACY = 100000


def _median(col: str):
    """Median from a mergeable quantile sketch, so no class is buffered whole in one task."""
    return F.percentile_approx(col, 0.5, MEDIAN_ACCURACY)


def _class_medians(train: DataFrame) -> DataFrame:
    return train.groupBy("class").agg(_median("kmph").alias("median"))


def _predict_medians(rows: DataFrame, medians: DataFrame, overall: float | None) -> DataFrame:
    fallback = F.lit(overall).cast("double")
    return rows.join(medians, "class", "left").withColumn(
        "predicted_kmph", F.least(F.greatest(F.coalesce("median", fallback), F.lit(5.0)), F.lit(130.0)))


def impute_speeds(segments: DataFrame) -> Fitted:
    """Predict km/h for roads without a usable limit from roads of the same class.

    Speed limits follow the road class closely, so the model is the median
    limit of each class learned on the training rows (the value that minimises
    absolute error), with the overall median for classes not seen in training,
    clipped to 5..130 km/h.
    """
    rows = speed_rows(segments)
    labelled = rows.where(F.col("kmph").isNotNull())
    train, test = labelled.randomSplit([0.8, 0.2], seed=SEED)
    medians = _class_medians(train)
    overall = train.agg(_median("kmph")).first()[0]
    scored = _predict_medians(test, medians, overall)
    mae = scored.agg(F.avg(F.abs(F.col("predicted_kmph") - F.col("kmph")))).first()[0]
    predictions = _predict_medians(rows.where(F.col("kmph").isNull()), medians, overall).select(
        "id", "predicted_kmph")
    return Fitted(predictions, {"test_mae": mae})


# ---------------------------------------------------------------------------
# Late deliveries


def delivery_rows(wh: Warehouse) -> DataFrame:
    """Distinct lines with features known before receipt, and the late label where known."""
    orders = wh.orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_orderdate",
                              "o_orderpriority")
    lines = wh.lineitem.dropDuplicates(["l_orderkey", "l_linenumber"]).join(orders, "l_orderkey", "left")
    return lines.select(
        "l_orderkey", "l_linenumber",
        F.datediff("l_commitdate", "l_shipdate").cast("double").alias("commit_after_ship"),
        F.datediff("l_shipdate", "o_orderdate").cast("double").alias("ship_after_order"),
        F.datediff("l_commitdate", "o_orderdate").cast("double").alias("commit_after_order"),
        F.col("l_quantity").cast("double").alias("quantity"),
        F.col("l_discount").cast("double").alias("discount"),
        F.coalesce(F.col("l_shipmode"), F.lit("?")).alias("shipmode"),
        F.coalesce(F.col("l_shipinstruct"), F.lit("?")).alias("shipinstruct"),
        F.coalesce(F.col("o_orderpriority"), F.lit("?")).alias("priority"),
        F.when(F.col("l_receiptdate").isNotNull(),
               (F.col("l_receiptdate") > F.col("l_commitdate")).cast("double")).alias("label"),
    )


def late_delivery(wh: Warehouse) -> Fitted:
    """Probability that a line not yet received arrives after its commit date."""
    # Training passes over the rows many times, so they are brought together once.
    spark = wh.lineitem.sparkSession
    rows = storage.write(delivery_rows(wh), f"{fresh_dir(spark, 'late-delivery')}/rows")
    labelled = rows.where(F.col("label").isNotNull())
    train, test = labelled.randomSplit([0.8, 0.2], seed=SEED)
    categorical = ["shipmode", "shipinstruct", "priority"]
    numeric = ["commit_after_ship", "ship_after_order", "commit_after_order", "quantity", "discount"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    stages.append(VectorAssembler(inputCols=numeric + [f"{c}_ix" for c in categorical],
                                  outputCol="features", handleInvalid="keep"))
    stages.append(GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=4,
                                seed=SEED))
    model = Pipeline(stages=stages).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(model.transform(test))
    unlabelled = rows.where(F.col("label").isNull())
    predictions = model.transform(unlabelled).select(
        "l_orderkey", "l_linenumber", vector_to_array("probability")[1].alias("p_late"))
    return Fitted(predictions, {"test_auc": auc})


# Jobs over a folder of lake tables: (spark, folder) -> DataFrame.


def run_speed_limit_imputation(spark: SparkSession, folder: str) -> DataFrame:
    return impute_speeds(read_table(spark, folder, "segments")).predictions


def run_late_delivery_model(spark: SparkSession, folder: str) -> DataFrame:
    return late_delivery(Warehouse.from_folder(spark, folder)).predictions
