"""cairn: lake analytics and road routing on Spark.

The package reads lake tables (Parquet, CSV, JSON, Iceberg snapshots), answers the
classic decision-support reports over a sales warehouse, and turns nested road-map
data into a weighted directed graph on which it routes whole tables of trips.

Subpackages:

- ``sources``   lake scans, catalog registration, table loads and writes
- ``functions`` column-level helpers (geometry decoding, geodesic length, speeds)
- ``operators`` DataFrame-to-DataFrame building blocks (latest version, ids,
                nearest-vertex snapping, distributed shortest paths)
- ``plans``     the jobs themselves: reports, network build, routing, checks
- ``streaming`` Structured Streaming versions of the incremental jobs
"""

__all__ = ["session"]
