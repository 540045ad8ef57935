"""Continuous overlay of delivered polygons with the configured biomes' zone links.

Only rows of configured biomes whose class is 'dY' with Y among the biome's requested years
count. Per polygon and eligible zone link the stream keeps the area of the polygon's latest
version; a newer version replaces the polygon's rows, also when it moves out of scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.operators import analytics as A
from canopy.operators import catalog as C
from canopy.operators import source as S
from canopy.operators import spatial as SP
from canopy.plans.store import Warehouse
from canopy.sources import tables as TB
from canopy.streaming.upsert import BATCH_BYTES, LatestVersionStream

RESULT_SCHEMA = ("biome string, year int, uid bigint, id_data_loi_loinames bigint, "
                 "id_period bigint, area double")


def scope(wh: Warehouse):
    """Work plan and eligible links of the configured biomes (checked once, up front)."""
    t = wh.inputs
    biomes = C.resolved_biomes(t.job_config)
    lookup = C.dataset_lookup(biomes, t.dataset)
    ids = C.period_id_lookup(C.period_bounds(biomes, lookup, wh.period()), lookup, wh.period())
    plan = C.work_plan(biomes, ids).select("biome", "year", F.col("id_loi").cast("long"),
                                           "id_period")
    members = C.zone_membership(biomes, lookup, t.dataset_zone, t.zone_layer, t.zone)
    return plan.cache(), members.cache()


def overlay_rows(current: DataFrame, plan: DataFrame, members: DataFrame,
                 zone: DataFrame) -> DataFrame:
    years = plan.select("biome", "year").distinct()
    polys = S.with_repaired(
        current.withColumn("year", S.mapping_year(F.col("class_name")))
        .where(F.col("year").isNotNull())
        .join(F.broadcast(years), ["biome", "year"], "left_semi"))
    items = polys.select("uid", "biome", "year", "geom", *SP.BOX).join(
        F.broadcast(plan), ["biome", "year"])
    zones = (members.select("biome", "id_loi", "gid").distinct()
             .join(SP.broadcast_if_small(SP.repaired_zones(zone)), "gid"))
    pairs = SP.relate_pairs(SP.zone_candidates(items, zones, on=("biome", "id_loi")))
    links = members.select("biome", "id_loi", "gid", "id_data_loi_loinames")
    return (pairs.where(F.col("area") > 0).join(SP.broadcast_if_small(links), ["biome", "id_loi", "gid"])
            .select("biome", "year", "uid", "id_data_loi_loinames", "id_period", "area"))


def run_to_completion(wh: Warehouse) -> DataFrame:
    plan, members = scope(wh)
    zone = wh.inputs.zone
    s = LatestVersionStream(
        wh.spark, TB.table_path(wh.root, "yearly_deforestation"), wh.path("stream_features"),
        lambda changed: overlay_rows(changed, plan, members, zone), RESULT_SCHEMA)
    q = s.start(wh.path("stream_features/_checkpoint"), bytes_per_trigger=BATCH_BYTES)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return s.derived()
