"""Feature building: overlay each configured biome-year's pieces with the dataset's enabled
zones per layer and append the new fact rows once.

All lookups (dataset, period, class) are resolved and checked before anything is written; the
overlay of every work item runs as one Spark plan; the new rows are appended in a single write
under a fresh run folder, so a failed run appends nothing and a rerun appends nothing new.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.operators import catalog as C
from canopy.operators import facts as FX
from canopy.operators import spatial as SP
from canopy.plans import ingest as I
from canopy.plans.store import FEATURES_OUT_SCHEMA, Warehouse, has_data, new_run_id


@dataclass
class Resolved:
    """Everything the overlay needs from the catalog, already checked."""
    biomes: DataFrame
    lookup: DataFrame
    plan: DataFrame
    classes: DataFrame
    members: DataFrame


def resolve(wh: Warehouse, job_config: DataFrame, pairing: str = "matched") -> Resolved:
    t = wh.inputs
    biomes = C.resolved_biomes(job_config)
    lookup = C.dataset_lookup(biomes, t.dataset)
    period = wh.period()
    bounds = C.period_bounds(biomes, lookup, period)
    ids = C.period_id_lookup(bounds, lookup, period)
    if pairing == "cross":
        plan = C.work_plan_cross(biomes, ids).drop("period_year")
    else:
        plan = C.work_plan(biomes, ids)
    classes = C.class_id_lookup(lookup, t.dataset_class, t.land_class)
    members = C.zone_membership(biomes, lookup, t.dataset_zone, t.zone_layer, t.zone)
    # The catalog side is tiny; cache it so the checks above are not recomputed per use.
    return Resolved(biomes, lookup, plan.cache(), classes.cache(), members.cache())


def ensure_pieces(wh: Warehouse, plan: DataFrame, job_config: DataFrame,
                  max_vertices: int = I.MAX_VERTICES) -> None:
    """Stage and subdivide the plan's biome-years that have no pieces in the warehouse yet."""
    needed = plan.select("biome", "year").distinct()
    have = wh.pieces().select("biome", "year").distinct()
    missing = needed.join(have, ["biome", "year"], "left_anti")
    if missing.isEmpty():
        return
    jobs = missing.join(C.source_tables(job_config), "biome", "left")
    I.stage(wh, jobs, max_vertices)


def candidate_facts(wh: Warehouse, r: Resolved, run_ts: dt.datetime,
                    cell_size: float = SP.ZONE_CELL_SIZE) -> DataFrame:
    """One row per piece and eligible zone link of every work item, before the append. A piece meets
    each zone once, whatever the number of layers and periods that ask for the pair."""
    items = r.plan.select("biome", "year", F.col("id_loi").cast("long"), "id_period")
    keys = items.select("biome", "year").distinct().collect()
    pieces = (wh.pieces()
              .where(F.col("biome").isin(sorted({k.biome for k in keys}))
                     & F.col("year").isin(sorted({k.year for k in keys})))
              .select("biome", "year", "fid", "geom", *SP.BOX)
              .join(F.broadcast(items.select("biome", "year").distinct()), ["biome", "year"],
                    "left_semi"))
    links = (r.members.select("biome", F.col("id_loi").cast("long"), "gid", "id_data_loi_loinames")
             .join(F.broadcast(items), ["biome", "id_loi"]).drop("id_loi"))
    zones = links.select("biome", "gid").distinct().join(
        SP.broadcast_if_small(SP.repaired_zones(wh.inputs.zone)), "gid")
    over = SP.overlay_pairs(SP.zone_candidates(pieces, zones, cell_size, on=("biome",)))
    return (over.join(SP.broadcast_if_small(links), ["biome", "year", "gid"])
            .join(F.broadcast(r.classes), "biome")
            .select("id_period", "id_data_loi_loinames", "id_data_class",
                    F.lit(run_ts).cast("timestamp").alias("created_at"),
                    F.col("fid").alias("gid_polygon"), F.col("ogeom").alias("geom"), "area"))


def append_facts(wh: Warehouse, candidates: DataFrame, run_ts: dt.datetime,
                 period_ids: list[int] | None = None, key: Sequence[str] = FX.FACT_KEY) -> DataFrame:
    """Append the candidates whose key is new and return the appended rows. Facts that agree in the
    columns of ``key`` are the same fact."""
    existing = wh.features()
    if period_ids is not None:
        existing = existing.where(F.col("id_period").isin(period_ids))
    fresh = FX.new_facts(candidates, existing, key)
    run_id = new_run_id(run_ts)
    (fresh.withColumn("run_id", F.lit(run_id))
     .write.mode("append").partitionBy("run_id", "id_period").parquet(wh.path("features")))
    path = f"{wh.path('features')}/run_id={run_id}"
    if not has_data(wh.spark, path):
        return wh.spark.createDataFrame([], FEATURES_OUT_SCHEMA)
    stored = T.StructType(FEATURES_OUT_SCHEMA.fields + [T.StructField("run_id", T.StringType())])
    return (wh.spark.read.schema(stored)
            .parquet(wh.path("features")).where(F.col("run_id") == run_id)
            .select(*FEATURES_OUT_SCHEMA.names))


def build_features(wh: Warehouse, job_config: DataFrame, run_ts: dt.datetime,
                   cell_size: float = SP.ZONE_CELL_SIZE, stage_missing: bool = True,
                   pairing: str = "matched", key: Sequence[str] = FX.FACT_KEY) -> DataFrame:
    r = resolve(wh, job_config, pairing)
    if stage_missing:
        ensure_pieces(wh, r.plan, job_config)
    cands = candidate_facts(wh, r, run_ts, cell_size)
    periods = [row.id_period for row in r.plan.select("id_period").distinct().collect()]
    return append_facts(wh, cands, run_ts, periods, key)
