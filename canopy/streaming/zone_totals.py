"""Per-zone yearly cleared-area totals kept up to date while polygons stream in.

Each uid contributes with its latest version only; a revision that changes a polygon's year or
shape replaces its contribution. The totals are an aggregate over the per-polygon contribution
table, which the stream maintains incrementally (see ``canopy.streaming.upsert``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.operators import analytics as A
from canopy.operators import source as S
from canopy.operators import spatial as SP
from canopy.plans.store import Warehouse
from canopy.sources import tables as TB
from canopy.streaming.upsert import BATCH_BYTES, LatestVersionStream

CONTRIBUTION_SCHEMA = ("uid bigint, biome string, id_loi bigint, gid bigint, year int, "
                       "area double")


def contributions(current: DataFrame, zone: DataFrame, zone_layer: DataFrame) -> DataFrame:
    """Positive intersection area of each current clearing polygon with each zone and layer."""
    polys = S.with_repaired(
        current.withColumn("year", S.mapping_year(F.col("class_name")))
        .where(F.col("year").isNotNull() & (F.col("srid") == S.SRID)))
    pairs = A.intersections(polys.select("uid", "biome", "year", "geom", *SP.BOX),
                            A.layer_shapes(zone, zone_layer))
    return (pairs.where(F.col("area") > 0)
            .join(SP.broadcast_if_small(A.layer_map(zone_layer)), "gid")
            .select("uid", "biome", "id_loi", "gid", "year", "area"))


def totals(contrib: DataFrame) -> DataFrame:
    return (contrib.groupBy("biome", "id_loi", "gid", "year")
            .agg(F.sum("area").alias("area"), F.count(F.lit(1)).alias("polygons")))


def stream(wh: Warehouse) -> LatestVersionStream:
    t = wh.inputs
    zone, zone_layer = t.zone, t.zone_layer
    return LatestVersionStream(
        wh.spark, TB.table_path(wh.root, "yearly_deforestation"),
        wh.path("stream_zone_totals"),
        lambda changed: contributions(changed, zone, zone_layer), CONTRIBUTION_SCHEMA)


def run_to_completion(wh: Warehouse) -> DataFrame:
    """Process every delivered file, then return the totals."""
    s = stream(wh)
    q = s.start(wh.path("stream_zone_totals/_checkpoint"), bytes_per_trigger=BATCH_BYTES)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return totals(s.derived())
