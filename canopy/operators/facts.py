"""Operators over the fact table (``features``): appends, audits and dashboard aggregates.

Geometry bytes are never shuffled for a duplicate test: rows are compared through an MD5 of
their WKB, and areas are computed before any deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopy.functions import geometry as G
from canopy.operators.spatial import broadcast_if_small

#: Conflict key of the fact table.
FACT_KEY = ("id_period", "id_data_loi_loinames", "id_data_class", "gid_polygon")
FACT_COLUMNS = ("id_period", "id_data_loi_loinames", "id_data_class", "created_at",
                "gid_polygon", "geom")


def _surrogate(col: str, dtype) -> F.Column:
    """Non-null stand-in for a key column in which nulls compare equal: (is null, value)."""
    default = F.lit("") if isinstance(dtype, T.StringType) else F.lit(0).cast(dtype)
    return F.struct(F.col(col).isNull().alias("n"), F.coalesce(F.col(col), default).alias("v"))


def new_facts(candidates: DataFrame, existing: DataFrame, key=FACT_KEY) -> DataFrame:
    """Candidates whose key is not in ``existing``, one per distinct key (nulls compare equal).

    Keys are replaced by non-null surrogates, so the de-duplication and the anti-join hash on
    the same columns and the candidates are shuffled once. Only the key columns of
    ``existing`` are read."""
    key = list(key)
    types = {f.name: f.dataType for f in candidates.schema.fields}
    names = [f"_k{i}" for i in range(len(key))]
    cands = candidates
    for name, k in zip(names, key):
        cands = cands.withColumn(name, _surrogate(k, types[k]))
    cands = cands.dropDuplicates(names)
    old = existing.select(*[_surrogate(k, types[k]).alias(n) for n, k in zip(names, key)])
    return cands.join(old, names, "left_anti").drop(*names)


def duplicate_facts(features: DataFrame, key=FACT_KEY) -> DataFrame:
    row = F.struct(F.col("created_at"), F.col("geom").isNull(), F.md5(F.col("geom")))
    return (features.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"),
                 F.max(row).alias("_hi"))
            .where(F.col("copies") >= 2)
            .select(*key, "copies", (F.col("_lo") == F.col("_hi")).alias("identical")))


def facts_by_run(features: DataFrame) -> DataFrame:
    base = features.select(*FACT_COLUMNS[:5], F.md5(F.col("geom")).alias("_h"),
                           F.col("geom").isNull().alias("_null"),
                           G.describe(F.col("geom")).getField("empty").alias("_empty"))
    # One scan: equal rows first, then each period and link of a run, which are few, then runs.
    equal = base.groupBy(*FACT_COLUMNS[:5], "_h").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("_empty").alias("empty_geoms"),
        F.count_if("_null").alias("null_geoms"))
    per_link = equal.groupBy("created_at", "id_period", "id_data_loi_loinames").agg(
        F.sum("rows").alias("rows"), F.sum(F.col("rows") - 1).alias("repeated"),
        F.sum("empty_geoms").alias("empty_geoms"), F.sum("null_geoms").alias("null_geoms"))
    return per_link.groupBy("created_at").agg(
        F.sum("rows").alias("rows"), F.sum("repeated").alias("repeated"),
        F.count_distinct("id_period").alias("periods"),
        F.count_distinct("id_data_loi_loinames").alias("links"),
        F.sum("empty_geoms").alias("empty_geoms"), F.sum("null_geoms").alias("null_geoms"))


def with_problem(features: DataFrame, period: DataFrame, dataset_zone: DataFrame,
                 dataset_class: DataFrame) -> DataFrame:
    """Fact rows with ``problem``: what is wrong with their references, null where nothing is."""
    p = period.select(F.col("id").alias("id_period"), F.col("id_data").alias("_dp"))
    z = dataset_zone.select(F.col("id").alias("id_data_loi_loinames"),
                            F.col("id_data").alias("_dz"))
    c = dataset_class.select(F.col("id").alias("id_data_class"), F.col("id_data").alias("_dc"))
    j = (features.join(broadcast_if_small(p), "id_period", "left")
         .join(broadcast_if_small(z), "id_data_loi_loinames", "left")
         .join(broadcast_if_small(c), "id_data_class", "left"))
    problem = (F.when(F.col("_dp").isNull(), "no_period")
               .when(F.col("_dz").isNull(), "no_zone_link")
               .when(F.col("_dc").isNull(), "no_class_link")
               .when((F.col("_dp") != F.col("_dz")) | (F.col("_dp") != F.col("_dc")),
                     "dataset_mismatch"))
    return j.select(*features.columns, problem.alias("problem"))


def orphan_facts(features: DataFrame, period: DataFrame, dataset_zone: DataFrame,
                 dataset_class: DataFrame) -> DataFrame:
    """Fact rows with broken references, by their key."""
    return with_problem(features.select(*FACT_KEY), period, dataset_zone, dataset_class).where("problem is not null")


def earliest_facts(features: DataFrame, key=FACT_KEY) -> DataFrame:
    """One row per key: the one written first, as an insert that skips conflicts leaves it. Of rows
    written at one time the one with the smallest geometry stays, bytes compared as unsigned, null
    last."""
    rest = [c for c in features.columns if c not in key and c not in ("created_at", "geom")]
    first = F.min(F.struct("created_at", F.col("geom").isNull().alias("no_geom"), "geom", *rest)).alias("first")
    return features.groupBy(*key).agg(first).select(
        *[F.col(c) if c in key else F.col(f"first.{c}").alias(c) for c in features.columns])


def compare_with_source(features: DataFrame, cleared: DataFrame, biomes: DataFrame, period: DataFrame,
                        dataset_zone: DataFrame, zone_layer: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Area of each period and zone link in the fact table next to that of the source polygons.

    ``cleared`` has biome, year, gid and area; ``biomes`` tells which dataset a biome belongs to. Equal
    fact rows count once; facts whose period or link is missing, or of another dataset, don't count.
    The two agree when they differ by ``tolerance`` of the larger one at most."""
    link = dataset_zone.select(F.col("id").alias("id_data_loi_loinames"), "id_data", "id_loi_loinames")
    ends = period.select(F.col("id").alias("id_period"), "id_data", "end_date")
    pair = ["id_period", "id_data_loi_loinames"]
    rows = features.select(*FACT_COLUMNS[:5], F.md5("geom").alias("_h"),
                           F.coalesce(G.area(G.repair(F.col("geom"))), F.lit(0.0)).alias("area"))
    facts = (rows.dropDuplicates([*FACT_COLUMNS[:5], "_h"]).groupBy(*pair).agg(F.sum("area").alias("fact_area"))
             .join(broadcast_if_small(ends.select("id_period", "id_data")), "id_period")
             .join(broadcast_if_small(link.select("id_data_loi_loinames", "id_data")), ["id_data_loi_loinames", "id_data"]))
    zones = zone_layer.select(F.col("id").alias("id_loi_loinames"), F.col("gid_loinames").alias("gid"))
    mapped = ends.where((F.month("end_date") == 7) & (F.dayofmonth("end_date") == 31)).select(
        "id_period", "id_data", F.year("end_date").alias("year"))
    source = (cleared.join(F.broadcast(biomes), "biome").join(broadcast_if_small(mapped), ["id_data", "year"])
              .join(broadcast_if_small(link.join(zones, "id_loi_loinames")), ["id_data", "gid"])
              .groupBy(*pair).agg(F.sum("area").alias("source_area")))
    both = facts.select(*pair, "fact_area").join(source, pair, "full").select(
        *pair, F.coalesce("fact_area", F.lit(0.0)).alias("fact_area"), F.coalesce("source_area", F.lit(0.0)).alias("source_area"))
    apart = F.abs(F.col("fact_area") - F.col("source_area"))
    return both.withColumn("agrees", apart <= tolerance * F.greatest("fact_area", "source_area"))


def distinct_facts_with_area(features: DataFrame) -> DataFrame:
    """Fact rows with exact repeats collapsed and the planar area of each geometry."""
    base = features.select(*FACT_COLUMNS[:5], F.md5(F.col("geom")).alias("_h"),
                           F.coalesce(G.area(F.col("geom")), F.lit(0.0)).alias("area"))
    return base.dropDuplicates([*FACT_COLUMNS[:5], "_h"]).drop("_h")


def _pieces_and_area(rows: DataFrame, keys) -> DataFrame:
    """Distinct gid_polygon count (exact) and summed area per key, in two stages over one scan."""
    return (rows.groupBy(*keys, "gid_polygon").agg(F.sum("area").alias("area"))
            .groupBy(*keys).agg(F.sum("area").alias("area"), F.count("gid_polygon").alias("pieces")))


def export_data(features: DataFrame, dataset_zone: DataFrame, zone_layer: DataFrame,
                period: DataFrame) -> DataFrame:
    """Piece count and area per dataset, period, layer, zone and class link."""
    facts = distinct_facts_with_area(features)
    links = dataset_zone.select(F.col("id").alias("id_data_loi_loinames"), "id_data",
                                F.col("id_loi_loinames"))
    layers = zone_layer.select(F.col("id").alias("id_loi_loinames"), "id_loi",
                               F.col("gid_loinames").alias("gid"))
    periods = period.select(F.col("id").alias("id_period"), "end_date")
    j = (facts.join(F.broadcast(links), "id_data_loi_loinames")
         .join(F.broadcast(layers), "id_loi_loinames")
         .join(F.broadcast(periods), "id_period"))
    keys = ["id_data", "id_period", "end_date", "id_loi", "gid", "id_data_class"]
    return _pieces_and_area(j, keys).select(*keys, "pieces", "area")


def period_totals(features: DataFrame, period: DataFrame, dataset_zone: DataFrame,
                  zone_layer: DataFrame, layer: int = 1) -> DataFrame:
    facts = distinct_facts_with_area(features)
    layer_ids = zone_layer.where(F.col("id_loi") == int(layer)).select(
        F.col("id").alias("id_loi_loinames"))
    links = dataset_zone.select(F.col("id").alias("id_data_loi_loinames"), "id_loi_loinames").join(
        F.broadcast(layer_ids), "id_loi_loinames", "left_semi")
    periods = period.select(F.col("id").alias("id_period"), "id_data", "end_date")
    j = (facts.join(F.broadcast(links.select("id_data_loi_loinames")), "id_data_loi_loinames",
                    "left_semi")
         .join(F.broadcast(periods), "id_period"))
    keys = ["id_data", "id_period", "end_date"]
    return _pieces_and_area(j, keys).select(*keys, "pieces", "area")


def approx_distinct_pieces(features: DataFrame) -> DataFrame:
    """Rows and distinct pieces per period and zone link. The distinct count is computed in two
    aggregation stages, so it is exact and still never gathers a group in one task."""
    keys = ["id_period", "id_data_loi_loinames"]
    rows = features.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    pieces = (features.select(*keys, "gid_polygon").where(F.col("gid_polygon").isNotNull())
              .distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("pieces")))
    return (rows.join(pieces, keys, "left")
            .select(*keys, "rows", F.coalesce("pieces", F.lit(0)).alias("pieces")))
