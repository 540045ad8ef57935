"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Every job reads the land-cover tables under ``root`` (see ``canopy.sources.tables``) and returns
a DataFrame. Jobs that write (ingest, feature building, publishing, control records) write to a
warehouse folder: the ``warehouse`` argument, the ``canopy.warehouse.dir`` setting, or a fresh
folder under the cluster's ``spark.checkpoint.dir``. Input tables are never modified.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy import session
from canopy.functions import geometry as G
from canopy.operators import analytics as A
from canopy.operators import catalog as C
from canopy.operators import facts as FX
from canopy.operators import source as S
from canopy.operators import spatial as SP
from canopy.plans import control as CT
from canopy.plans import features as FB
from canopy.plans import history as H
from canopy.plans import ingest as I
from canopy.plans import publish as P
from canopy.plans.store import Warehouse, has_data, new_run_id
from canopy.sources import tables as TB


def _t(spark: SparkSession, root: str) -> TB.Tables:
    session.prepare(spark)
    return TB.Tables(spark, root)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def _wh(spark: SparkSession, root: str, warehouse: str | None) -> Warehouse:
    session.prepare(spark)
    return Warehouse(spark, root, warehouse)


def _polygon_rows(t: TB.Tables) -> DataFrame:
    """Source rows with a non-empty polygonal geometry, exact repeats once, with raw boxes."""
    rows = t.yearly_deforestation.where(F.col("geom").isNotNull()).dropDuplicates(
        ["uid", "updated_at"])
    i = G.describe(F.col("geom"))
    return (rows.withColumn("_i", i)
            .where(F.col("_i.kind").isin("Polygon", "MultiPolygon") & ~F.col("_i.empty"))
            .select("uid", "updated_at", "geom", F.col("_i.xmin").alias("xmin"),
                    F.col("_i.ymin").alias("ymin"), F.col("_i.xmax").alias("xmax"),
                    F.col("_i.ymax").alias("ymax")))


def _repaired_rows(t: TB.Tables) -> DataFrame:
    """As _polygon_rows, with repaired shapes and their boxes."""
    rows = t.yearly_deforestation.where(F.col("geom").isNotNull()).dropDuplicates(
        ["uid", "updated_at"]).select("uid", "updated_at", "geom")
    return S.with_repaired(rows)


def _current(t: TB.Tables) -> DataFrame:
    return S.current_clearing(t.yearly_deforestation)


# ----------------------------------------------------------------- catalog and configuration


def requested_biomes(spark: SparkSession, root: str) -> DataFrame:
    """Normalized biome requests with their status and settings."""
    return C.requested_biomes(_t(spark, root).job_config)


def configured_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Requested biomes that have settings, and the ones that have none."""
    return C.configured_datasets(_t(spark, root).job_config)


def dataset_lookup(spark: SparkSession, root: str, prefix: str = C.DATASET_PREFIX) -> DataFrame:
    """Dataset id of each resolved biome by the naming convention."""
    t = _t(spark, root)
    return C.dataset_lookup(C.resolved_biomes(t.job_config), t.dataset, prefix)


def period_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Start and end of the period ending on 31 July of each requested year."""
    t = _t(spark, root)
    biomes = C.resolved_biomes(t.job_config)
    return C.period_bounds(biomes, C.dataset_lookup(biomes, t.dataset), t.period)


def period_id_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Period id of each biome and requested year."""
    t = _t(spark, root)
    biomes = C.resolved_biomes(t.job_config)
    lookup = C.dataset_lookup(biomes, t.dataset)
    return C.period_id_lookup(C.period_bounds(biomes, lookup, t.period), lookup, t.period)


def class_id_lookup(spark: SparkSession, root: str,
                    class_name: str = C.CLEARING_CLASS) -> DataFrame:
    """Class-link id of the clearing class for each biome's dataset."""
    t = _t(spark, root)
    lookup = C.dataset_lookup(C.resolved_biomes(t.job_config), t.dataset)
    return C.class_id_lookup(lookup, t.dataset_class, t.land_class, class_name)


def latest_period(spark: SparkSession, root: str) -> DataFrame:
    """Largest period id and latest end date per dataset."""
    return C.latest_period(_t(spark, root).period)


def next_period(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Whether each biome's ingest year needs a new period; added periods are appended to the
    period table, so a rerun finds them and adds nothing."""
    wh = _wh(spark, root, warehouse)
    decided = C.next_period(C.resolved_biomes(wh.inputs.job_config), wh.period())
    added = decided.where(F.col("action") == "added").select("id", "id_data", "start_date",
                                                             "end_date")
    if not added.isEmpty():
        wh.append(added, "period_added")
    return decided


def _period_ids(t: TB.Tables):
    biomes = C.resolved_biomes(t.job_config)
    lookup = C.dataset_lookup(biomes, t.dataset)
    ids = C.period_id_lookup(C.period_bounds(biomes, lookup, t.period), lookup, t.period)
    return biomes, lookup, ids


def work_plan(spark: SparkSession, root: str) -> DataFrame:
    """Work items (biome, year, layer) with each year's own period."""
    biomes, _, ids = _period_ids(_t(spark, root))
    return C.work_plan(biomes, ids)


def work_plan_cross(spark: SparkSession, root: str) -> DataFrame:
    """Every year paired with every period of the biome, for comparison."""
    biomes, _, ids = _period_ids(_t(spark, root))
    return C.work_plan_cross(biomes, ids)


def zone_membership(spark: SparkSession, root: str) -> DataFrame:
    """Zones enabled for each biome's dataset in its layers."""
    t = _t(spark, root)
    biomes = C.resolved_biomes(t.job_config)
    lookup = C.dataset_lookup(biomes, t.dataset)
    return C.zone_membership(biomes, lookup, t.dataset_zone, t.zone_layer, t.zone)


def input_check(spark: SparkSession, root: str) -> DataFrame:
    """Source rows present for each configured biome's ingest year."""
    t = _t(spark, root)
    return C.input_check(C.resolved_biomes(t.job_config), t.yearly_deforestation)


def catalog_load(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and key violations of the catalog tables, read with declared schemas."""
    t = _t(spark, root)
    return C.catalog_load({n: t.get(n) for n in TB.CATALOG_TABLES}, TB.CATALOG_KEYS)


def catalog_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """References between catalog tables that point at nothing."""
    t = _t(spark, root)
    refs = [
        ("period.id_data", t.period, "id_data", t.dataset, "id"),
        ("dataset_class.id_data", t.dataset_class, "id_data", t.dataset, "id"),
        ("dataset_zone.id_data", t.dataset_zone, "id_data", t.dataset, "id"),
        ("data_filter.id_data", t.data_filter, "id_data", t.dataset, "id"),
        ("dataset_class.id_class", t.dataset_class, "id_class", t.land_class, "id"),
        ("zone_layer.gid_loinames", t.zone_layer, "gid_loinames", t.zone, "gid"),
        ("dataset_zone.id_loi_loinames", t.dataset_zone, "id_loi_loinames", t.zone_layer, "id"),
    ]
    return C.dangling_references(refs)


def period_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Overlaps, gaps, repeated end dates and inverted ranges in the periods."""
    return C.period_integrity_check(_t(spark, root).period)


# ----------------------------------------------------------------- source delivery


def class_year_filter(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Source rows of one mapping year's clearing class."""
    return S.class_year_filter(_t(spark, root).yearly_deforestation, year)


def source_extract(spark: SparkSession, root: str, biome: str = "amazon",
                   year: int = 2020) -> DataFrame:
    """One biome-year's clearing polygons in uid order."""
    return S.source_extract(_t(spark, root).yearly_deforestation, biome, year)


def geometry_contract(spark: SparkSession, root: str, warehouse: str | None = None
                      ) -> DataFrame:
    """Contract verdict of every source row; rows that break the contract are written with all
    their columns to the quarantine table."""
    wh = _wh(spark, root, warehouse)
    checked = S.geometry_contract(wh.source())
    checked.where(F.col("verdict") != "ok").write.mode("overwrite").parquet(
        wh.path("quarantine_contract"))
    return checked.select("uid", "updated_at", "verdict")


def latest_source_revision(spark: SparkSession, root: str,
                           warehouse: str | None = None) -> DataFrame:
    """Upsert the latest version of each polygon into the current-polygon table."""
    wh = _wh(spark, root, warehouse)
    delivery, current, path = wh.source(), wh.version("current"), wh.path("revisions")
    known = spark.read.parquet(path) if has_data(spark, path) else None
    if current is None or known is None:
        merged = S.latest_source_revision(delivery)
    else:
        merged = S.upsert_current(current, delivery, known)
    # The list of revisions comes first: a rerun after a stop then counts each of them once.
    wh.append(S.new_revisions(delivery, known), "revisions")
    return wh.publish(merged, "current")


def source_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Merge the delivery's versions into the history table with validity intervals."""
    wh = _wh(spark, root, warehouse)
    return wh.publish(S.merge_history(wh.version("history"), wh.source()), "history")


def duplicate_polygons(spark: SparkSession, root: str) -> DataFrame:
    """Different uids delivered with the same shape."""
    return A.duplicate_polygons(S.latest_source_revision(_t(spark, root).yearly_deforestation))


def geometry_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Kinds of bad geometry per biome and class."""
    return S.quality_report(_t(spark, root).yearly_deforestation)


def late_detections(spark: SparkSession, root: str) -> DataFrame:
    """Polygons drawn on images after their mapping year ended."""
    cur = S.latest_source_revision(_t(spark, root).yearly_deforestation)
    return A.late_detections(A.clearing_rows(cur))


def assign_gid(spark: SparkSession, root: str) -> DataFrame:
    """Serial gid per configured biome-year in uid order, after the geometry contract."""
    t = _t(spark, root)
    jobs = C.resolved_biomes(t.job_config).select("biome", "year")
    rows = S.geometry_contract(S.extract_jobs(t.yearly_deforestation, jobs)).where(
        F.col("verdict") == "ok")
    # The numbering reads its rows several times; the geometry check runs once.
    return S.assign_gid(session.cut_lineage(rows)).select("biome", "year", "gid", "uid", "geom")


# ----------------------------------------------------------------- geometry jobs


def bbox_join(spark: SparkSession, root: str, layer: int = 1) -> DataFrame:
    """Polygon-zone pairs whose bounding boxes meet."""
    t = _t(spark, root)
    zones = A.layer_shapes(t.zone, t.zone_layer, layer)
    raw = (t.zone.where(F.col("geom").isNotNull())
           .join(zones.select("gid"), "gid", "left_semi"))
    raw = SP.with_box(raw, "geom", SP.ZBOX).where(F.col("zxmin").isNotNull())
    pairs = SP.box_pairs(_polygon_rows(t), raw.select("gid", *SP.ZBOX), SP.ZONE_CELL_SIZE)
    return pairs.select("uid", "updated_at", "gid")


def _layer_zone_rows(t: TB.Tables, layer: int) -> DataFrame:
    return A.layer_shapes(t.zone, t.zone_layer, layer)


def intersects_join(spark: SparkSession, root: str, layer: int = 1) -> DataFrame:
    """Polygon-zone pairs whose shapes share a point, with a touch-only flag."""
    t = _t(spark, root)
    pairs = A.intersections(_repaired_rows(t), _layer_zone_rows(t, layer))
    return pairs.select("uid", "updated_at", "gid", (F.col("area") <= 0).alias("touch_only"))


def covered_by(spark: SparkSession, root: str, layer: int = 1) -> DataFrame:
    """Whether each intersecting polygon lies wholly in the zone."""
    t = _t(spark, root)
    pairs = A.intersections(_repaired_rows(t), _layer_zone_rows(t, layer))
    return pairs.select("uid", "updated_at", "gid", "covered")


def repair_geometry(spark: SparkSession, root: str) -> DataFrame:
    """Valid MultiPolygon of every polygonal source row."""
    t = _t(spark, root)
    rows = t.yearly_deforestation.where(F.col("geom").isNotNull()).dropDuplicates(
        ["uid", "updated_at"])
    i = G.describe(F.col("geom"))
    typed = rows.withColumn("_i", i).where(F.col("_i.kind").isin("Polygon", "MultiPolygon"))
    fixed = typed.withColumn("fixed", G.repair(F.col("geom")))
    return fixed.select("uid", "updated_at",
                        (F.col("_i.valid") | F.col("_i.empty")).alias("was_valid"),
                        F.col("fixed").alias("geom"), G.area(F.col("fixed")).alias("area"))


def clip_to_zone(spark: SparkSession, root: str, layer: int = 1) -> DataFrame:
    """Raw intersection of each intersecting polygon-zone pair."""
    t = _t(spark, root)
    cands = SP.zone_candidates(_repaired_rows(t), _layer_zone_rows(t, layer))
    src = cands.withColumnRenamed("geom", "_src")
    out = src.select("uid", "updated_at", "gid", F.inline(G.clip(F.col("_src"), F.col("zgeom"))))
    return out.select("uid", "updated_at", "gid", "geom", "dim", "area")


def polygon_parts(spark: SparkSession, root: str, layer: int = 1) -> DataFrame:
    """Only the polygonal parts of each clipped geometry."""
    clipped = clip_to_zone(spark, root, layer)
    parts = clipped.select("uid", "updated_at", "gid", G.polygon_parts(F.col("geom")).alias("p"))
    return parts.select("uid", "updated_at", "gid", F.col("p.geom").alias("geom"),
                        F.col("p.parts").alias("parts"), F.col("p.area").alias("area"))


def to_multi(spark: SparkSession, root: str) -> DataFrame:
    """Every source geometry as a MultiPolygon, with its type before."""
    t = _t(spark, root)
    rows = t.yearly_deforestation.where(F.col("geom").isNotNull()).dropDuplicates(
        ["uid", "updated_at"])
    m = rows.select("uid", "updated_at", G.to_multi(F.col("geom")).alias("m"))
    return m.select("uid", "updated_at", F.col("m.geom").alias("geom"),
                    F.col("m.type_before").alias("type_before"))


def overlay(spark: SparkSession, root: str, layer: int = 1, drop_empty: bool = False
            ) -> DataFrame:
    """Part of each polygon inside each intersecting zone, as a MultiPolygon."""
    t = _t(spark, root)
    over = SP.overlay_pairs(SP.zone_candidates(_repaired_rows(t), _layer_zone_rows(t, layer)))
    if drop_empty:
        over = over.where(F.col("area") > 0)
    return over.select("uid", "updated_at", "gid", "covered", F.col("ogeom").alias("geom"),
                       "area")


def simplify_geometries(spark: SparkSession, root: str, tolerance: float = 0.001) -> DataFrame:
    """Lighter zone shapes within a distance tolerance. Vertices before are those of the repaired
    shape: where rings cross themselves, repair adds the points where they do."""
    t = _t(spark, root)
    valid = t.zone.where(F.col("geom").isNotNull()).select("gid", G.repair(F.col("geom")).alias("geom"))
    z = valid.select("gid", G.simplify(F.col("geom"), tolerance).alias("s"), F.col("geom"))
    return z.where(F.col("s").isNotNull()).select(
        "gid", F.col("s").alias("geom"),
        G.describe(F.col("geom")).getField("vertices").alias("vertices_before"),
        G.describe(F.col("s")).getField("vertices").alias("vertices_after"))


def zone_stats(spark: SparkSession, root: str) -> DataFrame:
    """Geometry summary of every zone."""
    t = _t(spark, root)
    return A.zone_stats(t.zone, t.zone_layer)


def subdivide(spark: SparkSession, root: str, max_vertices: int = I.MAX_VERTICES) -> DataFrame:
    """Pieces of each staged polygon within the vertex cap (staged from the configured years)."""
    wh = _wh(spark, root, None)
    jobs = _ingest_jobs(wh)
    I.stage(wh, jobs, max_vertices)
    pieces = _of_jobs(wh.pieces(), jobs)
    i = G.describe(F.col("geom"))
    return pieces.withColumn("_i", i).select(
        "biome", "year", "gid", "geom", F.col("_i.vertices").alias("vertices"),
        F.col("_i.area").alias("area"))


def _ingest_jobs(wh: Warehouse) -> DataFrame:
    t = wh.inputs
    resolved = C.resolved_biomes(t.job_config)
    return resolved.select("biome", "year").join(C.source_tables(t.job_config), "biome", "left")


def _of_jobs(rows: DataFrame, jobs: DataFrame) -> DataFrame:
    """Rows of the biome-years in ``jobs``; a warehouse may hold others."""
    keys = jobs.select("biome", F.col("year").cast("int")).distinct()
    return rows.join(F.broadcast(keys), ["biome", "year"], "left_semi")


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Stable text id of every piece."""
    wh = _wh(spark, root, None)
    jobs = _ingest_jobs(wh)
    I.stage(wh, jobs)
    return _of_jobs(wh.pieces(), jobs).select("biome", "year", "gid", "fid", "geom")


def stage_replace(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Staged table after replacing each configured biome-year's partition."""
    wh = _wh(spark, root, warehouse)
    I.stage(wh, _ingest_jobs(wh))
    return wh.staged()


def union_sources(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Pieces of every planned biome-year as one tagged input."""
    wh = _wh(spark, root, warehouse)
    r = FB.resolve(wh, wh.inputs.job_config)
    FB.ensure_pieces(wh, r.plan, wh.inputs.job_config)
    keys = r.plan.select("biome", "year").distinct()
    return wh.pieces().join(F.broadcast(keys), ["biome", "year"], "left_semi").select(
        "biome", "year", "fid", "geom")


def spatial_layout(spark: SparkSession, root: str, cell_size: float = 1.0,
                   warehouse: str | None = None) -> DataFrame:
    """Pieces stored clustered by grid cell with their boxes."""
    wh = _wh(spark, root, warehouse)
    I.stage(wh, _ingest_jobs(wh))
    s = F.lit(float(cell_size))
    pieces = wh.pieces().select(
        "biome", "year", "fid", "geom", *SP.BOX,
        F.floor(F.col("xmin") / s).alias("_i"), F.floor(F.col("ymin") / s).alias("_j"))
    # The trailing keys let a crowded cell spread over several files while its rows stay
    # contiguous, so no single task writes a hot spot.
    laid = (pieces.repartitionByRange("biome", "year", "_i", "_j", "ymin", "xmin", "fid")
            .sortWithinPartitions("biome", "year", "_i", "_j", "ymin", "xmin", "fid")
            .withColumn("cell", F.concat_ws("_", F.col("_i").cast("string"),
                                            F.col("_j").cast("string")))
            .drop("_i", "_j"))
    path = wh.path("pieces_by_cell")
    laid.write.mode("overwrite").partitionBy("biome", "year").parquet(path)
    return spark.read.parquet(path).select("biome", "year", "fid", "geom", *SP.BOX, "cell")


def staging_check(spark: SparkSession, root: str, max_vertices: int = I.MAX_VERTICES,
                  warehouse: str | None = None) -> DataFrame:
    """Staged polygons fully covered by their pieces, and pieces within the cap. What the warehouse
    holds is checked as it is; only biome-years that were never staged are staged first."""
    wh = _wh(spark, root, warehouse)
    keys = _ingest_jobs(wh)
    absent = keys.join(F.broadcast(wh.staged().select("biome", "year").distinct()), ["biome", "year"], "left_anti")
    if not absent.isEmpty():
        I.stage(wh, session.cut_lineage(absent), max_vertices)
    staged = wh.staged().select(
        "biome", "year", "gid",
        F.coalesce(G.area(G.repair(F.col("geom"))), F.lit(0.0)).alias("staged_area"))
    i = G.describe(F.col("geom"))
    pieces = (wh.pieces().withColumn("_i", i).groupBy("biome", "year", "gid")
              .agg(F.sum("_i.area").alias("piece_area"), F.count(F.lit(1)).alias("pieces"),
                   F.count(F.when(F.col("_i.vertices") > max_vertices, 1)).alias("over_cap")))
    j = staged.withColumn("_staged", F.lit(True)).join(pieces, ["biome", "year", "gid"], "full")
    pa = F.coalesce(F.col("piece_area"), F.lit(0.0))
    agree = ((F.col("staged_area") == 0) & (pa == 0)) | (
        F.abs(F.col("staged_area") - pa) <= F.lit(1e-9) * F.greatest(F.col("staged_area"), pa))
    return j.select(
        "biome", "year", "gid", "staged_area", pa.alias("piece_area"),
        F.coalesce(F.col("pieces"), F.lit(0)).alias("pieces"),
        F.coalesce(F.col("over_cap"), F.lit(0)).alias("over_cap"),
        (F.col("_staged").isNotNull() & F.coalesce(agree, F.lit(False))
         & (F.coalesce(F.col("over_cap"), F.lit(0)) == 0)).alias("ok"))


# ----------------------------------------------------------------- pipelines


def ingest_biome_year(spark: SparkSession, root: str, max_vertices: int = I.MAX_VERTICES,
                      warehouse: str | None = None) -> DataFrame:
    """Add periods, stage and subdivide the requested biome-years."""
    wh = _wh(spark, root, warehouse)
    return I.ingest(wh, wh.inputs.job_config, max_vertices)


def build_features(spark: SparkSession, root: str, run_ts: dt.datetime | None = None,
                   warehouse: str | None = None, key: Sequence[str] = FX.FACT_KEY) -> DataFrame:
    """Overlay the planned pieces with their zones and append the fact rows whose ``key`` is new."""
    wh = _wh(spark, root, warehouse)
    return FB.build_features(wh, wh.inputs.job_config, run_ts or _now(), key=key)


def append_new_facts(spark: SparkSession, root: str, run_ts: dt.datetime | None = None,
                     warehouse: str | None = None) -> DataFrame:
    """Append freshly overlaid candidate facts, skipping keys already present."""
    wh = _wh(spark, root, warehouse)
    ts = run_ts or _now()
    r = FB.resolve(wh, wh.inputs.job_config)
    FB.ensure_pieces(wh, r.plan, wh.inputs.job_config)
    cands = FB.candidate_facts(wh, r, ts).drop("area")
    periods = [row.id_period for row in r.plan.select("id_period").distinct().collect()]
    return FB.append_facts(wh, cands, ts, periods).drop("area")


def refresh_biomes(spark: SparkSession, root: str, run_ts: dt.datetime | None = None,
                   max_vertices: int = I.MAX_VERTICES, warehouse: str | None = None
                   ) -> DataFrame:
    """Ingest then build features in one application; per work item what was appended."""
    wh = _wh(spark, root, warehouse)
    return CT.refresh(wh, wh.inputs.job_config, run_ts or _now(), max_vertices)


def incremental_refresh(spark: SparkSession, root: str, run_ts: dt.datetime | None = None,
                        warehouse: str | None = None) -> DataFrame:
    """Process only biome-years with source rows newer than their last recorded stage run."""
    wh = _wh(spark, root, warehouse)
    return CT.incremental_refresh(wh, wh.inputs.job_config, run_ts or _now())


def pending_work(spark: SparkSession, root: str, stage: str = "ingest") -> DataFrame:
    """Biome-years with data newer than the stage's last recorded run."""
    t = _t(spark, root)
    return CT.pending_work(t.control, t.yearly_deforestation, stage)


def control_record(spark: SparkSession, root: str, run_ts: dt.datetime | None = None,
                   warehouse: str | None = None) -> DataFrame:
    """Ingest the configured biome-years and record each with the rows that were staged."""
    wh = _wh(spark, root, warehouse)
    started = run_ts or _now()
    items = I.ingest(wh, wh.inputs.job_config).select("biome", "year", F.col("staged").alias("row_count"))
    return CT.record(wh, items, "ingest", started)


def replace_period_facts(spark: SparkSession, root: str, biome: str = "cerrado",
                         year: int = 2022, lois=(1, 2, 3, 4), run_ts: dt.datetime | None = None,
                         warehouse: str | None = None) -> DataFrame:
    """Whole fact table after replacing one biome-year's period facts for the given layers."""
    wh = _wh(spark, root, warehouse)
    return CT.replace_period_facts(wh, biome, year, list(lois), run_ts or _now())


def publish_dashboard(spark: SparkSession, root: str, run_ts: dt.datetime | None = None,
                      warehouse: str | None = None) -> DataFrame:
    """Write the dashboard's JSON file sets in order and record the publish."""
    wh = _wh(spark, root, warehouse)
    return P.publish(wh, run_ts or _now())


def export_classes(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Dashboard class configuration: per dataset, its enabled classes sorted by link id, written
    as JSON under one folder per dataset."""
    wh = _wh(spark, root, warehouse)
    return P.write_set(P.classes(wh.inputs), wh.path("publish/classes"), ["id_data"])


def export_filters(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Dashboard filter configuration: per dataset, its filters sorted by id (names as stored),
    written as JSON under one folder per dataset."""
    wh = _wh(spark, root, warehouse)
    return P.write_set(P.filters(wh.inputs), wh.path("publish/filters"), ["id_data"])


def export_periods(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Dashboard period configuration: per dataset, its periods by end date with ISO dates, written
    as JSON under one folder per dataset."""
    wh = _wh(spark, root, warehouse)
    return P.write_set(P.periods(wh.inputs, wh.period()), wh.path("publish/periods"), ["id_data"])


def export_zones(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Zone lists the dashboard offers per dataset and layer (trimmed names, one entry per link),
    written as JSON under one folder per dataset and layer."""
    wh = _wh(spark, root, warehouse)
    return P.write_set(P.zones(wh.inputs), wh.path("publish/zones"), ["id_data", "id_loi"])


def export_layers(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Distinct dataset-layer pairs reachable through the zone links, written as JSON under one
    folder per dataset."""
    wh = _wh(spark, root, warehouse)
    return P.write_set(P.layers(wh.inputs), wh.path("publish/layers"), ["id_data"])


def export_data_files(spark: SparkSession, root: str, warehouse: str | None = None
                      ) -> DataFrame:
    """Dashboard data files: distinct pieces and area (square degrees) per dataset, period, layer,
    zone and class link, written as JSON partitioned by dataset."""
    wh = _wh(spark, root, warehouse)
    return P.write_set(P.data_files(wh.inputs, wh.features(), wh.period()), wh.path("publish/data"), ["id_data"])


def migration_parity_check(spark: SparkSession, root: str, warehouse: str | None = None
                           ) -> DataFrame:
    """Per period and zone link: legacy facts against the same periods rebuilt here."""
    wh = _wh(spark, root, warehouse)
    return H.migration_parity(wh, _now())


# ----------------------------------------------------------------- fact table audits


def duplicate_facts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Fact keys held by more than one row, with the copy count and whether the copies are
    identical."""
    return FX.duplicate_facts(_wh(spark, root, warehouse).features())


def orphan_facts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Fact rows whose period, zone link or class link is missing or belongs to another dataset."""
    wh = _wh(spark, root, warehouse)
    return FX.orphan_facts(wh.features(), wh.period(), wh.inputs.dataset_zone, wh.inputs.dataset_class)


def facts_by_run(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Per earlier run (created_at): rows, repeats, periods, links and empty or null geometries
    written."""
    return FX.facts_by_run(_wh(spark, root, warehouse).features())


def period_totals(spark: SparkSession, root: str, layer: int = 1, warehouse: str | None = None) -> DataFrame:
    """Dashboard summary line: distinct pieces and area per dataset and period for one layer."""
    wh = _wh(spark, root, warehouse)
    return FX.period_totals(wh.features(), wh.period(), wh.inputs.dataset_zone, wh.inputs.zone_layer, layer)


def approx_distinct_polygons_per_zone(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rows and distinct pieces per period and zone link of the fact table."""
    return FX.approx_distinct_pieces(_wh(spark, root, warehouse).features())


def clean_fact_table(spark: SparkSession, root: str, run_ts: dt.datetime | None = None,
                     warehouse: str | None = None) -> DataFrame:
    """Keep each fact once, move facts with broken references to quarantine, and put the clean table
    in the place of the old one."""
    wh = _wh(spark, root, warehouse)
    t = wh.inputs
    checked = session.cut_lineage(FX.with_problem(wh.features(with_area=True), wh.period(), t.dataset_zone, t.dataset_class))
    clean = FX.earliest_facts(checked.where("problem is null").drop("problem"))
    quarantined = checked.where("problem is not null").select(*TB.SCHEMAS["features"].names, "problem")
    return wh.replace_features(clean, new_run_id(run_ts or _now()), quarantined).drop("area")


def zone_year_area_pieces_parity(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Cleared area per period and zone link in the fact table against the current source polygons, to
    find missing, stale or repeated facts."""
    wh = _wh(spark, root, warehouse)
    t = wh.inputs
    pairs = A.intersections(_current(t).select("biome", "year", "geom", *SP.BOX), A.layer_shapes(t.zone, t.zone_layer))
    cleared = pairs.where("area > 0").groupBy("biome", "year", "gid").agg(F.sum("area").alias("area"))
    known = spark.createDataFrame([(b,) for b in C.KNOWN_BIOMES], "biome string")
    biomes = C.dataset_lookup(known, t.dataset, check=False).where("matches = 1").select("biome", "id_data")
    return FX.compare_with_source(wh.features(), cleared, biomes, wh.period(), t.dataset_zone, t.zone_layer)


# ----------------------------------------------------------------- area analytics


def _zya(t: TB.Tables) -> DataFrame:
    return A.zone_year_area(_current(t), t.zone, t.zone_layer)


def zone_year_area(spark: SparkSession, root: str) -> DataFrame:
    """Cleared area and polygon count per biome, layer, zone and year."""
    return _zya(_t(spark, root))


def zone_area_km2(spark: SparkSession, root: str) -> DataFrame:
    """Cleared area on the GRS80 ellipsoid per biome, layer, zone and year."""
    t = _t(spark, root)
    return A.zone_area_km2(_current(t), t.zone, t.zone_layer)


def zone_share_of_area(spark: SparkSession, root: str) -> DataFrame:
    """Share of each zone's area cleared per biome, layer and year."""
    t = _t(spark, root)
    return A.zone_share_of_area(_zya(t), t.zone)


def cumulative_loss_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Running cleared area per zone from its first year with clearing to the biome's latest year,
    gap years included."""
    t = _t(spark, root)
    last = (A.clearing_rows(S.latest_source_revision(t.yearly_deforestation))
            .groupBy("biome").agg(F.max("year").alias("last_year")))
    return A.cumulative_loss(session.cut_lineage(_zya(t)), last)


def year_over_year_change(spark: SparkSession, root: str) -> DataFrame:
    """Change in cleared area per zone from one mapping year to the next."""
    return A.year_over_year(session.cut_lineage(_zya(_t(spark, root))))


def top_zones_by_loss(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k zones with the most cleared area per layer and year."""
    return A.top_zones(_zya(_t(spark, root)), k)


def zone_year_pivot(spark: SparkSession, root: str, layer: int = 1) -> DataFrame:
    """Zone-by-year table of cleared area for one layer and the years 2020-2024."""
    t = _t(spark, root)
    zya = A.zone_year_area(_current(t), t.zone, t.zone_layer)
    return A.zone_year_pivot(zya, t.zone, t.zone_layer, layer)


def zone_loss_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of each zone's yearly cleared area (2015-2024) and its 2025 forecast."""
    return A.loss_forecast(_zya(_t(spark, root)))


def majority_zone(spark: SparkSession, root: str, layer: int = 1) -> DataFrame:
    """For each current clearing polygon, the zone of a layer holding the largest part of it."""
    t = _t(spark, root)
    return A.majority_zone(_current(t), _layer_zone_rows(t, layer))


def uncovered_area(spark: SparkSession, root: str, layer: int = 3) -> DataFrame:
    """Area of each current clearing polygon outside every zone of a layer (overlapping zones
    counted once)."""
    t = _t(spark, root)
    return A.uncovered_area(_current(t), _layer_zone_rows(t, layer))


def tiling_layer_check(spark: SparkSession, root: str, layer: int = 1) -> DataFrame:
    """Checks that a layer tiling the extent keeps each polygon's area when it is split by zones."""
    t = _t(spark, root)
    return A.tiling_check(_current(t), _layer_zone_rows(t, layer))


def dissolve_zone_year(spark: SparkSession, root: str, layer: int = 1) -> DataFrame:
    """Union of all clearing inside each zone and year, counting overlapping polygons once."""
    t = _t(spark, root)
    return A.dissolve(_current(t), _layer_zone_rows(t, layer))


def nearest_zone(spark: SparkSession, root: str, layer: int = 3) -> DataFrame:
    """For polygons touching no zone of a layer, the nearest zone and its distance."""
    t = _t(spark, root)
    return A.nearest_zone(_current(t), _layer_zone_rows(t, layer))


def overlapping_polygons(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of same biome-year polygons whose areas overlap (possible double mapping)."""
    return A.overlapping_polygons(_current(_t(spark, root)))


def polygon_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of touching or overlapping polygons per biome and year."""
    return A.polygon_clusters(_current(_t(spark, root)))


def zone_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Neighbouring zones within each layer and the length of boundary they share."""
    t = _t(spark, root)
    return A.zone_adjacency(t.zone, t.zone_layer)


def zone_containment(spark: SparkSession, root: str, child: int = 2, parent: int = 1
                     ) -> DataFrame:
    """For each zone of a finer layer, the coarser-layer zone that holds most of it."""
    t = _t(spark, root)
    return A.zone_containment(t.zone, t.zone_layer, child, parent)


def hotspot_grid(spark: SparkSession, root: str, cell: float = 0.25) -> DataFrame:
    """Polygon count and area per regular grid cell (by centroid) and year, for heat maps."""
    return A.hotspot_grid(_current(_t(spark, root)), cell)


def polygon_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Clearing polygons per delivered-area size class, biome and year."""
    cur = S.latest_source_revision(_t(spark, root).yearly_deforestation)
    return A.polygon_size_histogram(A.clearing_rows(cur))


def biome_year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Headline counts and areas of current clearing polygons per biome and year."""
    cur = S.latest_source_revision(_t(spark, root).yearly_deforestation)
    return A.biome_year_totals(A.clearing_rows(cur))


def state_year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Clearing polygons and delivered area per state and year across biomes."""
    cur = S.latest_source_revision(_t(spark, root).yearly_deforestation)
    return A.state_year_totals(A.clearing_rows(cur))


def approx_area_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and upper percentiles of delivered polygon size per biome and year."""
    cur = S.latest_source_revision(_t(spark, root).yearly_deforestation)
    return A.area_quantiles(A.clearing_rows(cur))


def clearing_increment(spark: SparkSession, root: str) -> DataFrame:
    """Per biome and year, the land cleared for the first time, cleared again, and cleared so far."""
    return A.clearing_increment(_current(_t(spark, root)))


def clearing_fronts(spark: SparkSession, root: str, distance: float = 0.01) -> DataFrame:
    """Clearing per biome and year by the year its front opened, to tell new fronts from old ones that
    grow."""
    return A.clearing_fronts(_current(_t(spark, root)), distance)


def restated_totals(spark: SparkSession, root: str) -> DataFrame:
    """How each mapping year's cleared total changed from one yearly report to the next."""
    return A.restated_totals(_t(spark, root).yearly_deforestation)


def loss_around_zones(spark: SparkSession, root: str, layer: int = 3, distance: float = 0.1) -> DataFrame:
    """Clearing close to each zone of a layer but outside it, per biome and year (distance in degrees)."""
    t = _t(spark, root)
    return A.loss_around_zones(_current(t), _layer_zone_rows(t, layer), distance)


def cross_layer_area(spark: SparkSession, root: str, layer_a: int = 3, layer_b: int = 2) -> DataFrame:
    """Cleared area per biome and year where zones of two layers meet."""
    t = _t(spark, root)
    return A.cross_layer_area(_current(t), t.zone, t.zone_layer, layer_a, layer_b)


def streaming_zone_totals(spark: SparkSession, root: str, warehouse: str | None = None
                          ) -> DataFrame:
    """Per-zone yearly totals kept up to date from a stream of source files."""
    from canopy.streaming import zone_totals
    wh = _wh(spark, root, warehouse)
    return zone_totals.run_to_completion(wh)


def streaming_features(spark: SparkSession, root: str, warehouse: str | None = None
                       ) -> DataFrame:
    """Per polygon and zone link area of the latest version, from a stream of source files."""
    from canopy.streaming import features_stream
    wh = _wh(spark, root, warehouse)
    return features_stream.run_to_completion(wh)


def scene_year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Clearing per satellite scene and year, with the scene's share of its biome-year."""
    cur = S.latest_source_revision(_t(spark, root).yearly_deforestation)
    return A.scene_year_totals(A.clearing_rows(cur))


def revision_changes(spark: SparkSession, root: str) -> DataFrame:
    """What revised deliveries changed: class, delivered area or shape, per biome and year."""
    return A.revision_changes(_t(spark, root).yearly_deforestation)


def piece_size_profile(spark: SparkSession, root: str, max_vertices: int = I.MAX_VERTICES
                       ) -> DataFrame:
    """How subdivide cut the configured years' polygons: pieces and polygons per power-of-two
    vertex band and biome-year, with the band's share of the pieces."""
    return A.piece_size_profile(subdivide(spark, root, max_vertices))


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each configured biome's ingest extract that break the geometry contract, per
    biome, year and reason, with the distinct polygons affected, so the mapping team can fix
    and redeliver them."""
    t = _t(spark, root)
    jobs_df = C.resolved_biomes(t.job_config).select("biome", "year")
    checked = S.geometry_contract(S.extract_jobs(t.yearly_deforestation, jobs_df))
    return (checked.where(F.col("verdict") != "ok")
            .groupBy("biome", "year", "verdict")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("uid").alias("polygons")))
