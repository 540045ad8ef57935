"""Operators over the delivered clearing polygons (the source table).

The source grows with the data, so nothing here gathers a group into one task: revisions are
merged with one shuffle by uid, and serial numbering splits each biome-year into uid ranges whose
offsets come from a small per-range count table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions import geometry as G
from canopy.operators.catalog import clearing_class

#: Spatial reference the pipelines accept (SIRGAS 2000 longitude/latitude).
SRID = 4674
#: Rows per uid range when numbering staged polygons.
GID_RANGE_ROWS = 1_000_000

SOURCE_COLUMNS = ("uid", "biome", "class_name", "state", "scene_id", "image_date", "area_km",
                  "srid", "updated_at", "geom")


def mapping_year(class_name: Column) -> Column:
    """Year Y of a class named exactly 'd' followed by four digits, else null."""
    return F.when(class_name.rlike(r"^d[0-9]{4}\z"),
                  F.substring(class_name, 2, 4).cast("int"))


def class_year_filter(source: DataFrame, year: int) -> DataFrame:
    """Rows whose class is exactly 'd{year}', with uid, biome and the unchanged geometry."""
    return source.where(F.col("class_name") == f"d{year}").select("uid", "biome", "geom")


def source_extract(source: DataFrame, biome: str, year: int) -> DataFrame:
    """One biome-year's clearing rows (uid, geom) in uid order."""
    return (source.where((F.col("biome") == biome) & (F.col("class_name") == f"d{year}"))
            .select("uid", "geom").orderBy("uid"))


def extract_jobs(source: DataFrame, jobs: DataFrame) -> DataFrame:
    """Rows of the source matching each job's biome and clearing class ('d' + year). The
    (configuration-sized) key lists also go into the scan as IN filters, so Parquet skips row
    groups of other biomes and classes."""
    keys = jobs.select("biome", "year").withColumn("class_name", clearing_class(F.col("year")))
    pairs = keys.select("biome", "class_name").distinct().collect()
    biomes = sorted({r.biome for r in pairs})
    classes = sorted({r.class_name for r in pairs})
    narrowed = source.where(F.col("biome").isin(biomes) & F.col("class_name").isin(classes))
    return narrowed.join(F.broadcast(keys), ["biome", "class_name"])


def contract_verdict(srid: Column, geom: Column) -> Column:
    """'ok' for a null geometry, whatever its SRID, or a MultiPolygon in the accepted one, else the reason."""
    kind = G.measure(geom).getField("kind")
    return (F.when(geom.isNull(), "ok")
            .when(srid.isNull() | (srid != SRID), "bad_srid")
            .when(kind == "MultiPolygon", "ok")
            .when(kind.isin("Polygon", "Other"), "bad_type")
            .otherwise("unparseable"))


def geometry_contract(source: DataFrame) -> DataFrame:
    """Source rows with a contract verdict column."""
    return source.withColumn("verdict", contract_verdict(F.col("srid"), F.col("geom")))


def latest_source_revision(source: DataFrame) -> DataFrame:
    """One row per uid: the version with the greatest updated_at, plus the number of distinct
    versions. One shuffle by uid; exact repeats collapse."""
    w = Window.partitionBy("uid").orderBy(F.col("updated_at").desc())
    ranked = (source.select(*SOURCE_COLUMNS)
              .withColumn("_rn", F.row_number().over(w))
              .withColumn("_dr", F.dense_rank().over(w)))
    versions = F.max("_dr").over(Window.partitionBy("uid"))
    return (ranked.withColumn("versions", versions.cast("long"))
            .where(F.col("_rn") == 1).drop("_rn", "_dr"))


def upsert_current(current: DataFrame, delivery: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert a delivery into the current-polygon table: the latest version per uid wins.
    ``revisions`` holds uid and updated_at of all earlier deliveries, so that ``versions`` also
    counts those that the current table no longer has."""
    rows = current.select(*SOURCE_COLUMNS).unionByName(delivery.select(*SOURCE_COLUMNS))
    counts = (rows.select("uid", "updated_at").unionByName(revisions.select("uid", "updated_at"))
              .distinct().groupBy(F.col("uid").alias("_uid")).agg(F.count("updated_at").alias("versions")))
    latest = latest_source_revision(rows).drop("versions")
    return latest.join(counts, latest["uid"].eqNullSafe(counts["_uid"])).drop("_uid")


def new_revisions(delivery: DataFrame, revisions: DataFrame | None) -> DataFrame:
    """uid and updated_at of delivered versions that ``revisions`` does not list yet."""
    found = delivery.select("uid", "updated_at").distinct()
    return found if revisions is None else found.join(revisions, ["uid", "updated_at"], "left_anti")


def source_history(source: DataFrame) -> DataFrame:
    """Version history per uid with validity intervals that chain without gaps."""
    versions = source.dropDuplicates(["uid", "updated_at"])
    w = Window.partitionBy("uid").orderBy("updated_at")
    return versions.select(
        "uid", F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
        "class_name", "area_km", "geom",
    ).withColumn("is_current", F.col("valid_to").isNull()).select(
        "uid", "valid_from", "valid_to", "is_current", "class_name", "area_km", "geom")


def merge_history(history: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """Merge new versions into a history table; a reload adds no version."""
    fresh = delivery.select("uid", F.col("updated_at"), "class_name", "area_km", "geom")
    if history is not None:
        fresh = history.select("uid", F.col("valid_from").alias("updated_at"), "class_name",
                               "area_km", "geom").unionByName(fresh)
    return source_history(fresh)


def current_clearing(source: DataFrame) -> DataFrame:
    """Current polygons whose class marks clearing in a mapping year ('dYYYY'), in the accepted
    SRID, repaired to valid non-empty MultiPolygons, with their bounding boxes."""
    current = latest_source_revision(source)
    return with_repaired(
        current.withColumn("year", mapping_year(F.col("class_name")))
        .where(F.col("year").isNotNull() & (F.col("srid") == SRID)))


def with_repaired(df: DataFrame, geom: str = "geom") -> DataFrame:
    """Replace geom by its repaired MultiPolygon and add its bounding box and area; rows whose
    geometry is null, empty or not polygonal are dropped."""
    info = G.measure(F.col(geom)).alias("_i")
    return (df.withColumn(geom, G.repair(F.col(geom)))
            .withColumn("_i", info)
            .where(F.col(geom).isNotNull() & ~F.col("_i.empty"))
            .withColumn("xmin", F.col("_i.xmin")).withColumn("ymin", F.col("_i.ymin"))
            .withColumn("xmax", F.col("_i.xmax")).withColumn("ymax", F.col("_i.ymax"))
            .withColumn("geom_area", F.col("_i.area"))
            .drop("_i"))


def assign_gid(rows: DataFrame, range_rows: int = GID_RANGE_ROWS) -> DataFrame:
    """Number rows 1..n per (biome, year) in uid order. Each biome-year is cut at quantiles of uid
    into ranges of about equal count, numbered in parallel; a small table of range counts gives
    each range its offset. Rows without uid come first."""
    largest = rows.groupBy("biome", "year").count().agg(F.max("count")).first()[0] or 0
    ranges = -(-largest // range_rows)
    cuts = F.array().cast("array<bigint>")
    if ranges > 1:
        cuts = F.percentile_approx("uid", [i / ranges for i in range(1, ranges)], 100 * ranges)
    stats = rows.groupBy("biome", "year").agg(cuts.alias("_cuts"))
    passed = F.filter(F.coalesce("_cuts", F.array().cast("array<bigint>")), lambda c: F.col("uid") > c)
    banded = (rows.join(F.broadcast(stats), ["biome", "year"])
              .withColumn("_band", F.size(passed)).drop("_cuts"))
    counts = banded.groupBy("biome", "year", "_band").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_c").over(Window.partitionBy("biome", "year").orderBy("_band")) - F.col("_c"))
    tie = F.md5(F.coalesce(F.col("geom"), F.lit(b"").cast("binary")))
    w = Window.partitionBy("biome", "year", "_band").orderBy("uid", "updated_at", tie)
    return (banded.join(F.broadcast(offsets.select("biome", "year", "_band", "_offset")),
                        ["biome", "year", "_band"])
            .withColumn("gid", (F.row_number().over(w) + F.col("_offset")).cast("long"))
            .drop("_band", "_offset"))


def quality_report(source: DataFrame) -> DataFrame:
    """Kinds of bad or suspect geometry per biome and stored class name."""
    i = G.describe(F.col("geom"))
    flagged = source.select(
        "biome", "class_name", "uid", "updated_at", "geom",
        F.col("srid"),
        i.alias("i"),
    )
    polygonal = F.col("i.kind").isin("Polygon", "MultiPolygon")
    counts = flagged.groupBy("biome", "class_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("geom").isNull(), 1)).alias("null_geom"),
        F.count(F.when(F.col("i.empty"), 1)).alias("empty_geom"),
        F.count(F.when(F.col("i.kind").isin("Polygon", "Other"), 1)).alias("not_multi"),
        F.count(F.when(F.col("i.kind") == "Unparseable", 1)).alias("unparseable"),
        F.count(F.when(F.col("srid").isNull() | (F.col("srid") != SRID), 1)).alias("bad_srid"),
        F.count(F.when(polygonal & ~F.col("i.empty") & ~F.col("i.valid"), 1)).alias("invalid"),
        F.count(F.when(polygonal & (F.col("i.parts") > 1), 1)).alias("multi_part"),
        F.count(F.when(F.col("i.holes") > 0, 1)).alias("with_holes"),
        F.max("i.vertices").alias("max_vertices"),
    )
    distinct_rows = (source.dropDuplicates(["uid", "updated_at"])
                     .groupBy("biome", "class_name").agg(F.count(F.lit(1)).alias("_distinct")))
    return (counts.join(distinct_rows, ["biome", "class_name"])
            .withColumn("repeated", F.col("rows") - F.col("_distinct"))
            .select("biome", "class_name", "rows", "repeated", "null_geom", "empty_geom",
                    "not_multi", "unparseable", "bad_srid", "invalid", "multi_part",
                    "with_holes", "max_vertices"))
