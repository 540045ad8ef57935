"""The warehouse: read-only input tables plus the tables the pipelines write.

Inputs (the source delivery, the catalog, earlier facts and control records) live under a root
folder and are never modified. Everything a job writes goes under the warehouse folder:

- ``period_added``: periods added by ingest (appended)
- ``staged``, ``pieces``, ``quarantine``: partitioned by biome and year, replaced per partition
- ``features``: fact rows appended by runs, partitioned by run and period
- ``features_versions``: whole fact tables; ``features_replaced``: the facts of periods that were
  replaced since; ``features_quarantined``: facts that a version left out for broken references.
  ``features_current`` names those that readers follow, in one row, so they never see a mix
- ``current``, ``history``: the source's latest polygons and all their versions, published as
  whole new versions in the same way; ``revisions`` lists the deliveries of each polygon
- ``control``: stage records (appended)

Readers see the union of the input table and the warehouse table, so a job behaves as if it had
appended to the original table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy import session
from canopy.functions import geometry as G
from canopy.sources import tables as TB

FEATURES_OUT_SCHEMA = T.StructType(TB.SCHEMAS["features"].fields + [
    T.StructField("area", T.DoubleType(), True)])
_RUN_SCHEMA = T.StructType(FEATURES_OUT_SCHEMA.fields + [T.StructField("run_id", T.StringType())])
_REPLACED = T.StructType([T.StructField("path", T.StringType()), T.StructField("periods", T.ArrayType(T.LongType())),
                          T.StructField("runs", T.ArrayType(T.StringType()))])
#: Versions of a table: where each lies (null: the input), the appended runs that it already holds,
#: and periods that were replaced since, with the runs that no longer count for them.
_POINTER_SCHEMA = T.StructType([T.StructField("number", T.LongType()), T.StructField("path", T.StringType()),
                                T.StructField("runs", T.ArrayType(T.StringType())),
                                T.StructField("replaced", T.ArrayType(_REPLACED))])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    if not path_exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(p).getFileCount() > 0


def new_run_id(run_ts: dt.datetime) -> str:
    return f"{run_ts.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, warehouse: str | None = None):
        self.spark = spark
        self.root = root
        self.dir = session.warehouse_dir(spark, warehouse)
        self.inputs = TB.Tables(spark, root)

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}"

    def _read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        path = self.path(name)
        if has_data(self.spark, path):
            return self.spark.read.schema(schema).parquet(path).select(*schema.names)
        return self.spark.createDataFrame([], schema)

    def source(self, name: str = "yearly_deforestation") -> DataFrame:
        """A delivery table. Biomes may be delivered in tables of their own, all of one schema."""
        return TB.read_path(self.spark, TB.table_path(self.root, name),
                            TB.SCHEMAS["yearly_deforestation"], name)

    def period(self) -> DataFrame:
        added = self._read_or_empty("period_added", TB.SCHEMAS["period"])
        return self.inputs.period.unionByName(added)

    def features(self, with_area: bool = False) -> DataFrame:
        """The fact table as it stands: its current version (the input until there is one), the facts
        that runs have appended since, and those of replaced periods. ``with_area`` adds each fact's
        planar area."""
        now = self._current("features") or Row(number=0, path=None, runs=[], replaced=[])
        names = [*TB.SCHEMAS["features"].names, *(["area"] if with_area else [])]
        replaced = now.replaced or []

        def without(rows: DataFrame, later: list[Row]) -> DataFrame:
            gone = sorted({p for r in later for p in r.periods})
            return rows.where(F.coalesce(~F.col("id_period").isin(gone), F.lit(True))) if gone else rows

        if now.path:
            base = self.spark.read.schema(FEATURES_OUT_SCHEMA).parquet(now.path)
        else:
            base = self.inputs.features.withColumn("area", G.area(F.col("geom"))) if with_area else self.inputs.features
        table = without(base.select(*names), replaced)
        written = self._read_or_empty("features", _RUN_SCHEMA).where(~F.col("run_id").isin(now.runs))
        for r in replaced:
            written = written.where(~(F.col("id_period").isin(r.periods) & F.col("run_id").isin(r.runs)))
        table = table.unionByName(written.select(*names))
        for i, r in enumerate(replaced):
            rows = self.spark.read.schema(FEATURES_OUT_SCHEMA).parquet(r.path)
            table = table.unionByName(without(rows.select(*names), replaced[i + 1:]))
        return table

    def _current(self, name: str) -> Row | None:
        return self._read_or_empty(f"{name}_current", _POINTER_SCHEMA).orderBy(F.desc("number")).first()

    def _point(self, name: str, path: str | None, runs: list[str], replaced: list[Row] = []) -> None:
        """Send readers of a versioned table to ``path``. The pointer is one row in one file, so
        they see the old version or the new one."""
        current = self._current(name)
        number = current.number + 1 if current else 0
        self.append(self.spark.createDataFrame([(number, path, runs, replaced)], _POINTER_SCHEMA).coalesce(1),
                    f"{name}_current")

    def version(self, name: str) -> DataFrame | None:
        """The current version of a table written by ``publish``; None before the first."""
        current = self._current(name)
        return self.spark.read.parquet(current.path) if current else None

    def write_version(self, table: DataFrame, name: str) -> str:
        """Write ``table`` as a version of ``name`` that readers don't follow yet; return its path."""
        path = f"{self.path(name)}_versions/v={uuid.uuid4().hex}"
        table.write.parquet(path)
        return path

    def follow(self, name: str, path: str) -> DataFrame:
        """Send readers of ``name`` to a version written before."""
        self._point(name, path, [])
        return self.spark.read.parquet(path)

    def publish(self, table: DataFrame, name: str) -> DataFrame:
        """Write ``table`` as the new version of ``name``. A failed write leaves the old one."""
        return self.follow(name, self.write_version(table, name))

    def _runs(self) -> list[str]:
        return [r.run_id for r in self._read_or_empty("features", _RUN_SCHEMA).select("run_id").distinct().collect()]

    def replace_features(self, table: DataFrame, name: str, quarantined: DataFrame | None = None) -> DataFrame:
        """Write ``table`` as a new version of the whole fact table, then point readers to it.
        ``quarantined`` are facts that it leaves out; they count once readers follow the version."""
        runs = self._runs()
        path = f"{self.path('features_versions')}/v={name}"
        if quarantined is not None:
            quarantined.write.parquet(f"{self.path('features_quarantined')}/version={name}")
        table.write.parquet(path)
        self._point("features", path, runs)
        return self.spark.read.schema(FEATURES_OUT_SCHEMA).parquet(path)

    def replace_periods(self, facts: DataFrame, periods: list[int], name: str) -> None:
        """Put ``facts`` in place of all facts of ``periods``; those of other periods aren't touched."""
        runs, now = self._runs(), self._current("features")
        path = f"{self.path('features_replaced')}/v={name}"
        facts.select(*FEATURES_OUT_SCHEMA.names).write.parquet(path)
        done = list(now.replaced or []) if now else []
        self._point("features", now.path if now else None, now.runs if now else [],
                    [*done, Row(path=path, periods=periods, runs=runs)])

    def start_features(self) -> None:
        """Begin a fact table without the facts of the input. Does nothing once there is a version."""
        if self._current("features") is None:
            path = f"{self.path('features_versions')}/v=start-{uuid.uuid4().hex[:8]}"
            self.spark.createDataFrame([], FEATURES_OUT_SCHEMA).write.parquet(path)
            self._point("features", path, [])

    def quarantined_features(self) -> DataFrame:
        """Facts that were left out for broken references, with the problem."""
        schema = T.StructType([*TB.SCHEMAS["features"].fields, T.StructField("problem", T.StringType()),
                               T.StructField("version", T.StringType())])
        named = self._read_or_empty("features_current", _POINTER_SCHEMA).select(
            F.substring_index("path", "/v=", -1).alias("version"))
        return (self._read_or_empty("features_quarantined", schema)
                .join(F.broadcast(named), "version", "left_semi").drop("version"))

    def control(self) -> DataFrame:
        added = self._read_or_empty("control", TB.SCHEMAS["control"])
        return self.inputs.control.unionByName(added)

    def staged(self) -> DataFrame:
        return self._read_or_empty("staged", TB.STAGED_SCHEMA)

    def pieces(self) -> DataFrame:
        return self._read_or_empty("pieces", TB.PIECES_SCHEMA)

    def append(self, df: DataFrame, name: str, partition_by=()) -> None:
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))

    def replace_partitions(self, df: DataFrame, name: str, keys: list[tuple[str, int]],
                           counts: dict[tuple[str, int], int]) -> None:
        """Overwrite the (biome, year) partitions in ``keys`` with the rows of ``df``; what a key
        without rows held before is emptied. Other partitions stay untouched."""
        path = self.path(name)
        if any(counts.get(k, 0) > 0 for k in keys):
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("biome", "year").parquet(path))
        body = T.StructType([f for f in df.schema.fields if f.name not in ("biome", "year")])
        for biome, year in keys:
            target = f"{path}/biome={biome}/year={year}"
            # One empty partition is enough for a table that has no rows yet to be readable.
            if counts.get((biome, year), 0) == 0 and (path_exists(self.spark, target) or not path_exists(self.spark, path)):
                self.spark.createDataFrame([], body).write.mode("overwrite").parquet(target)
