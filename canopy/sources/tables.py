"""Declared schemas of the land-cover tables and strict readers for them.

Every table is read with its declared ``StructType``. Before reading, the stored schema (taken
from the Parquet footers, no data scan) is compared with the declared one, and a column whose
stored type differs fails the read instead of being cast silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _D, _TS, _B, _DB, _BOOL = (
    T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.TimestampType(),
    T.BinaryType(), T.DoubleType(), T.BooleanType(),
)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "yearly_deforestation": _schema(
        ("uid", _L), ("biome", _S), ("class_name", _S), ("state", _S), ("scene_id", _S),
        ("image_date", _D), ("area_km", _DB), ("srid", _I), ("updated_at", _TS), ("geom", _B)),
    "dataset": _schema(("id", _L), ("name", _S)),
    "period": _schema(("id", _L), ("id_data", _L), ("start_date", _D), ("end_date", _D)),
    "land_class": _schema(("id", _L), ("name", _S)),
    "dataset_class": _schema(("id", _L), ("id_data", _L), ("id_class", _L)),
    "zone": _schema(("gid", _L), ("name", _S), ("geom", _B)),
    "zone_layer": _schema(("id", _L), ("id_loi", _L), ("gid_loinames", _L)),
    "dataset_zone": _schema(("id", _L), ("id_data", _L), ("id_loi_loinames", _L)),
    "features": _schema(
        ("id_period", _L), ("id_data_loi_loinames", _L), ("id_data_class", _L),
        ("created_at", _TS), ("gid_polygon", _S), ("geom", _B)),
    "job_config": _schema(
        ("biome", _S), ("year", _I), ("id_data", _L), ("source_table", _S),
        ("years", T.ArrayType(_I, True)), ("lois", T.ArrayType(_I, True))),
    "data_filter": _schema(("id", _L), ("id_data", _L), ("name", _S)),
    "control": _schema(
        ("stage", _S), ("biome", _S), ("year", _I), ("row_count", _L), ("run_ts", _TS)),
}

#: Tables of the catalog: small, fixed-size dimension tables.
CATALOG_TABLES = (
    "dataset", "period", "land_class", "dataset_class", "zone", "zone_layer", "dataset_zone",
    "data_filter",
)

#: Key column of each catalog table (declared primary key).
CATALOG_KEYS = {
    "dataset": "id", "period": "id", "land_class": "id", "dataset_class": "id", "zone": "gid",
    "zone_layer": "id", "dataset_zone": "id", "data_filter": "id",
}

#: Derived tables written by the pipelines.
STAGED_SCHEMA = _schema(
    ("biome", _S), ("year", _I), ("gid", _L), ("geom", _B),
    ("xmin", _DB), ("ymin", _DB), ("xmax", _DB), ("ymax", _DB))
PIECES_SCHEMA = _schema(
    ("biome", _S), ("year", _I), ("gid", _L), ("fid", _S), ("geom", _B),
    ("xmin", _DB), ("ymin", _DB), ("xmax", _DB), ("ymax", _DB))


class SchemaMismatch(ValueError):
    """A stored column type differs from the declared one."""


def table_path(root: str, name: str) -> str:
    """Location of a table under a root folder (``<root>/<name>.parquet``); a name with a slash is a
    location itself."""
    return name if "/" in name else f"{root.rstrip('/')}/{name}.parquet"


def check_schema(stored: T.StructType, declared: T.StructType, what: str) -> None:
    stored_types = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in stored_types:
            raise SchemaMismatch(f"{what}: column {field.name} is missing")
        if stored_types[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{what}: column {field.name} is stored as "
                f"{stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def read_path(spark: SparkSession, path: str, schema: T.StructType, what: str = "") -> DataFrame:
    """Read Parquet at ``path`` with a declared schema, failing on any stored type mismatch."""
    stored = spark.read.parquet(path).schema
    check_schema(stored, schema, what or path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the land-cover tables under ``root`` with its declared schema."""
    return read_path(spark, table_path(root, name), SCHEMAS[name], name)


class Tables:
    """The input tables of one root folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
