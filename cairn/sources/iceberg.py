"""Read one snapshot of an Iceberg table from its metadata file, without a catalog.

The metadata JSON names the current snapshot; its manifest list (Avro) names the
manifests (Avro), whose entries name the data files. Entries marked deleted are
skipped and the data folder is never listed, so files that no snapshot
references are never read. Columns are matched by Iceberg field id, so renamed
columns still line up. Tables whose snapshot carries delete files are refused.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
FIELD_ID_KEY = "parquet.field.id"

_PRIMITIVES = {
    "boolean": T.BooleanType(), "int": T.IntegerType(), "long": T.LongType(),
    "float": T.FloatType(), "double": T.DoubleType(), "date": T.DateType(),
    "string": T.StringType(), "binary": T.BinaryType(), "uuid": T.StringType(),
    "timestamp": T.TimestampNTZType(), "timestamptz": T.TimestampType(),
}

# Manifest entry status and data file content codes of the table format.
STATUS_DELETED = 2
CONTENT_DATA = 0


class UnsupportedSnapshot(ValueError):
    """The snapshot needs row-level deletes applied, which this reader refuses to skip."""


def _spark_type(t) -> T.DataType:
    if isinstance(t, str):
        if t.startswith("decimal"):
            p, s = t[t.index("(") + 1: t.index(")")].split(",")
            return T.DecimalType(int(p), int(s))
        if t.startswith("fixed"):
            return T.BinaryType()
        return _PRIMITIVES[t]
    kind = t["type"]
    if kind == "struct":
        return spark_schema(t)
    if kind == "list":
        return T.ArrayType(_spark_type(t["element"]))
    if kind == "map":
        return T.MapType(_spark_type(t["key"]), _spark_type(t["value"]))
    raise ValueError(f"unknown type {t!r}")


def spark_schema(struct: dict) -> T.StructType:
    """A table-format schema as a Spark schema carrying Parquet field ids."""
    return T.StructType([
        T.StructField(f["name"], _spark_type(f["type"]), not f.get("required", False),
                      {FIELD_ID_KEY: int(f["id"])})
        for f in struct["fields"]
    ])


def _read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0]


def snapshot_files(spark: SparkSession, metadata_path: str,
                   snapshot_id: int | None = None) -> tuple[dict, list[str]]:
    """(schema JSON, live data file paths) of a snapshot, following manifests only."""
    meta = json.loads(_read_text(spark, metadata_path))
    sid = snapshot_id if snapshot_id is not None else meta.get("current-snapshot-id")
    schemas = {s.get("schema-id", 0): s for s in meta.get("schemas", [meta.get("schema")])}
    if sid is None or sid == -1:
        return schemas[meta.get("current-schema-id", 0)], []
    snap = next(s for s in meta["snapshots"] if s["snapshot-id"] == sid)
    schema = schemas[snap.get("schema-id", meta.get("current-schema-id", 0))]
    manifests = spark.read.format(AVRO_FORMAT).load(snap["manifest-list"])
    if "content" in manifests.columns and manifests.where(F.col("content") != CONTENT_DATA).limit(1).count():
        raise UnsupportedSnapshot(f"snapshot {sid} carries delete files")
    paths = [r[0] for r in manifests.select("manifest_path").collect()]
    if not paths:
        return schema, []
    entries = spark.read.format(AVRO_FORMAT).load(paths).where(F.col("status") != STATUS_DELETED)
    if entries.where(F.col("data_file.content") != CONTENT_DATA).limit(1).count():
        raise UnsupportedSnapshot(f"snapshot {sid} carries delete files")
    files = [r[0] for r in entries.select("data_file.file_path").distinct().collect()]
    return schema, sorted(files)


def read_snapshot(spark: SparkSession, metadata_path: str, snapshot_id: int | None = None) -> DataFrame:
    """Rows of the live data files of a snapshot (default: the current one)."""
    schema_json, files = snapshot_files(spark, metadata_path, snapshot_id)
    schema = spark_schema(schema_json)
    if not files:
        return spark.createDataFrame([], schema)
    spark.conf.set("spark.sql.parquet.fieldId.read.enabled", "true")
    return spark.read.schema(schema).parquet(*files)
