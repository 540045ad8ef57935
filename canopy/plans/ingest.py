"""Ingest: add the next reporting period, extract a biome-year's clearing polygons, validate,
number and stage them, and cut them into pieces of bounded vertex count.

Every write replaces whole (biome, year) partitions, so rerunning a stopped ingest gives the same
tables; new periods are appended only when missing, so a rerun adds none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy import session
from canopy.functions import geometry as G
from canopy.operators import catalog as C
from canopy.operators import source as S
from canopy.plans.store import Warehouse
from canopy.sources import tables as TB

#: Default vertex cap of a piece (ring closing points included).
MAX_VERTICES = 256
#: Staged polygons that a task cuts into pieces.
SUBDIVIDE_ROWS = 10_000


def subdivide(staged: DataFrame, max_vertices: int = MAX_VERTICES) -> DataFrame:
    """Pieces of each staged polygon with at most ``max_vertices`` vertices; null or empty
    geometries give no rows. Equal pieces of one polygon are kept once."""
    pieces = staged.select(
        "biome", "year", "gid",
        F.explode(F.array_distinct(G.subdivide(F.col("geom"), max_vertices))).alias("geom"))
    i = G.measure(F.col("geom"))
    return pieces.withColumn("_i", i).select(
        "biome", "year", "gid", "geom", F.col("_i.vertices").alias("vertices"),
        F.col("_i.area").alias("area"), F.col("_i.xmin").alias("xmin"),
        F.col("_i.ymin").alias("ymin"), F.col("_i.xmax").alias("xmax"),
        F.col("_i.ymax").alias("ymax"))


def piece_ids(pieces: DataFrame) -> DataFrame:
    """Text id of each piece: the polygon's gid, '_' and the MD5 of the piece's WKB, so equal
    inputs give equal ids on every rerun."""
    return pieces.withColumn("fid", F.concat(F.col("gid").cast("string"), F.lit("_"),
                                             F.md5(F.col("geom"))))


def staged_rows(numbered: DataFrame) -> DataFrame:
    i = G.measure(F.col("geom"))
    return numbered.withColumn("_i", i).select(
        "biome", "year", "gid", "geom",
        F.col("_i.xmin").alias("xmin"), F.col("_i.ymin").alias("ymin"),
        F.col("_i.xmax").alias("xmax"), F.col("_i.ymax").alias("ymax"))


def extract(wh: Warehouse, jobs: DataFrame) -> DataFrame:
    """Source rows of every job's biome and clearing year, with a contract verdict."""
    names = sorted({r.source_table or "yearly_deforestation"
                    for r in jobs.select("source_table").distinct().collect()})
    frames = []
    for name in names:
        src = wh.source(name)
        wanted = jobs.where(F.coalesce(F.col("source_table"), F.lit("yearly_deforestation"))
                            == name)
        frames.append(S.extract_jobs(src, wanted.select("biome", "year")))
    rows = frames[0]
    for f in frames[1:]:
        rows = rows.unionByName(f)
    return S.geometry_contract(rows)


def stage(wh: Warehouse, jobs: DataFrame, max_vertices: int = MAX_VERTICES) -> dict:
    """Extract, validate, number, stage and subdivide the (biome, year) of each job row.
    ``jobs`` has biome, year and source_table. Returns staged and piece counts per key.

    The checked extract and the pieces are each materialized once (a reliable checkpoint), so
    counting and writing them does not repeat the scan or the geometry work."""
    keys = [(r.biome, int(r.year)) for r in jobs.select("biome", "year").distinct().collect()]
    checked = session.cut_lineage(extract(wh, jobs))
    per_key = {(r.biome, r.year): (r.good, r.bad) for r in checked.groupBy("biome", "year").agg(
        F.count(F.when(F.col("verdict") == "ok", 1)).alias("good"),
        F.count(F.when(F.col("verdict") != "ok", 1)).alias("bad")).collect()}
    bad = checked.where(F.col("verdict") != "ok")
    wh.replace_partitions(bad.select(*S.SOURCE_COLUMNS, "year", "verdict"), "quarantine", keys,
                          {k: v[1] for k, v in per_key.items()})
    good = checked.where(F.col("verdict") == "ok").drop("verdict")
    staged = staged_rows(S.assign_gid(good))
    staged_counts = {k: v[0] for k, v in per_key.items()}
    wh.replace_partitions(staged, "staged", keys, staged_counts)
    written = wh.staged().join(
        F.broadcast(wh.spark.createDataFrame(keys, "biome string, year int")), ["biome", "year"],
        "left_semi")
    # Few polygons take most of the time and lie together in files, so they are dealt out evenly.
    tasks = max(4 * wh.spark.sparkContext.defaultParallelism, sum(staged_counts.values()) // SUBDIVIDE_ROWS)
    written = written.repartition(tasks) if sum(staged_counts.values()) > SUBDIVIDE_ROWS else written
    pieces = session.cut_lineage(
        piece_ids(subdivide(written, max_vertices)).select(*TB.PIECES_SCHEMA.names))
    piece_counts = {(r.biome, r.year): r["count"]
                    for r in pieces.groupBy("biome", "year").count().collect()}
    wh.replace_partitions(pieces, "pieces", keys, piece_counts)
    return {k: (staged_counts.get(k, 0), piece_counts.get(k, 0)) for k in keys}


def ingest(wh: Warehouse, job_config: DataFrame, max_vertices: int = MAX_VERTICES) -> DataFrame:
    """Run ingest for every resolved biome; one summary row per biome."""
    resolved = C.resolved_biomes(job_config)
    jobs = resolved.select("biome", "year", "id_data").join(
        C.source_tables(job_config), "biome", "left")
    plan = C.next_period(jobs, wh.period())
    plan_rows = plan.collect()
    added = [r for r in plan_rows if r.action == "added"]
    if added:
        wh.append(wh.spark.createDataFrame(
            [(r.id, r.id_data, r.start_date, r.end_date) for r in added],
            TB.SCHEMAS["period"]), "period_added")
    counts = stage(wh, jobs, max_vertices)
    rows = []
    for r in plan_rows:
        year = r.end_date.year
        staged, pieces = counts.get((r.biome, year), (0, 0))
        rows.append((r.biome, year, r.id, r.action == "added", staged, pieces))
    return wh.spark.createDataFrame(
        rows, "biome string, year int, period_id bigint, added boolean, staged bigint, "
              "pieces bigint")
