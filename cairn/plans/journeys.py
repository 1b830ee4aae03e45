"""What driven journeys tell about a road network: durations by edge and hour, and corrected costs.

A journey is taken to follow the best route of its request. Reports that repeat, lack a time or end
before they begin are left out; long ones stay.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.plans.routing import routes_for
from cairn.session import fresh_dir
from cairn.sources import catalog, storage
from cairn.sources.tables import read_table

# A class counts as if this many more journeys had kept to the common factor.
PRIOR_JOURNEYS = 5
LEAST_FACTOR = 0.01


def observed_journeys(arrivals: DataFrame, steps: DataFrame) -> DataFrame:
    """``request_id, departed_at, observed, total``: seconds driven, and those of the best route."""
    observed = (F.unix_micros("arrived_at") - F.unix_micros("departed_at")) / 1e6
    driven = arrivals.where("arrived_at > departed_at").dropDuplicates(["request_id"]) \
        .select("request_id", "departed_at", observed.alias("observed"))
    totals = steps.where("edge = -1 and agg_cost > 0").select("request_id", F.col("agg_cost").alias("total"))
    return driven.join(totals, "request_id")


def edge_speed_profile(journeys: DataFrame, steps: DataFrame) -> DataFrame:
    """Quantiles of the seconds spent on each edge, by the hour of day (UTC) in which it was entered.

    A journey's duration is spread over its route in proportion to the edges' costs.
    """
    ratio = F.col("observed") / F.col("total")
    since_midnight = F.pmod(F.unix_micros("departed_at"), F.lit(86_400_000_000)) / 1e6
    entered = since_midnight + F.col("agg_cost") * ratio
    passed = storage.write(steps.where("edge >= 0").select("request_id", "edge", "cost", "agg_cost").join(
        journeys, "request_id").select(
        F.col("edge").alias("edge_id"), F.pmod(F.floor(entered / 3600), F.lit(24)).cast("int").alias("hour"),
        (F.col("cost") * ratio).alias("seconds")), f"{fresh_dir(steps.sparkSession, 'speed-profile')}/passed")
    return passed.groupBy("edge_id", "hour").agg(
        F.count("*").alias("journeys"), F.percentile("seconds", F.array(*map(F.lit, (0.1, 0.5, 0.9)))).alias("q")
    ).select("edge_id", "hour", "journeys", *[F.col("q")[i].alias(f"p{p}_seconds") for i, p in enumerate((10, 50, 90))])


def class_factors(journeys: DataFrame, steps: DataFrame, edges: DataFrame, rounds: int = 12) -> DataFrame:
    """``class, factor``: what to multiply the costs of each road class by.

    The factors give the least total absolute error of predicted against observed seconds. Each
    round solves a least-squares problem in which journeys weigh less the worse they are predicted;
    Spark adds up its few sums over all journeys. A class that few journeys used stays near the
    factor common to all, and one that none used has it. Without journeys all factors are 1.
    """
    spark = edges.sparkSession
    classes = sorted(r[0] for r in edges.select("class").distinct().collect())
    by_class = steps.where("edge >= 0").join(
        edges.select(F.col("edge_id").alias("edge"), "class"), "edge").groupBy("request_id").agg(
        F.array(*[F.sum(F.when(F.col("class") == c, F.col("cost")).otherwise(0.0)) for c in classes]).alias("x"))
    rows = storage.write(journeys.join(by_class, "request_id").select("x", "observed", "total"),
                         f"{fresh_dir(spark, 'class-factors')}/journeys")
    size = range(len(classes))
    n, common = rows.agg(F.count("*"), F.percentile(F.col("observed") / F.col("total"), 0.5)).first()
    best, least, factors = np.ones(len(classes)), np.inf, np.ones(len(classes))
    for step in range(rounds + 2 if n else 0):
        error = F.abs(F.col("observed") - sum((F.col("x")[i] * float(factors[i]) for i in size), F.lit(0.0)))
        weight = 1 / F.greatest(error, F.lit(1.0))
        pairs = [(i, j) for i in size for j in size if i <= j]
        sums = rows.select("x", "observed", error.alias("error"), weight.alias("w")).agg(
            F.sum("error"), *[F.sum(F.col("w") * F.col("x")[i] * F.col("x")[j]) for i, j in pairs],
            *[F.sum(F.col("w") * F.col("x")[i] * F.col("observed")) for i in size]).first()
        if sums[0] < least:
            best, least = factors, sums[0]
        if step == 0:  # all factors 1 first, then the common one, then better ones from there
            factors = np.full(len(classes), common)
            continue
        products = np.zeros((len(classes), len(classes)))
        for (i, j), value in zip(pairs, sums[1:]):
            products[i, j] = products[j, i] = value
        prior = PRIOR_JOURNEYS / n * np.trace(products) / len(classes)
        factors = np.maximum(LEAST_FACTOR, np.linalg.solve(
            products + prior * np.eye(len(classes)), np.array(sums[1 + len(pairs):]) + prior * common))
    return spark.createDataFrame([(c, float(f)) for c, f in zip(classes, best)], "class string, factor double")


def corrected_edges(edges: DataFrame, factors: DataFrame) -> DataFrame:
    """The edges with their costs multiplied by their class's factor; one-way edges stay one-way."""
    back = F.when(F.col("reverse_cost") < 0, F.col("reverse_cost")).otherwise(F.col("reverse_cost") * F.col("factor"))
    return edges.join(factors, "class").withColumns(
        {"cost": F.col("cost") * F.col("factor"), "reverse_cost": back}).select(*edges.columns)


# Jobs over a folder of lake tables: (spark, folder) -> DataFrame.


def run_edge_speed_profile(spark: SparkSession, folder: str) -> DataFrame:
    steps = routes_for(spark, folder).table(spark, "steps")
    return edge_speed_profile(observed_journeys(read_table(spark, folder, "trip_arrivals"), steps), steps)


def run_travel_time_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Learn the factors, and write the corrected edges to the table ``roads.calibrated_edges``."""
    routes = routes_for(spark, folder)
    steps, edges = routes.table(spark, "steps"), routes.network.table(spark, "edges")
    factors = class_factors(observed_journeys(read_table(spark, folder, "trip_arrivals"), steps), steps, edges)
    spark.sql("CREATE DATABASE IF NOT EXISTS roads")
    catalog.replace_table(spark, "roads.calibrated_edges", corrected_edges(edges, factors))
    return factors
