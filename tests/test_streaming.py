"""Streams with out-of-order and revised rows end where the batch answer is."""
import datetime as dt
import tempfile
import time
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from canopy import jobs
from canopy.plans.store import Warehouse
from canopy.sources import tables as TB
from canopy.streaming import zone_totals
from canopy.streaming.upsert import LatestVersionStream


def _copy_tables(spark, src_root, dst_root):
    for name in TB.SCHEMAS:
        if name != "yearly_deforestation":
            TB.read_table(spark, src_root, name).write.parquet(f"{dst_root}/{name}.parquet")


def test_late_and_revised_rows(spark, data_root):
    src_root = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="stream-root-")
    _copy_tables(spark, src_root, root)
    source = TB.read_table(spark, src_root, "yearly_deforestation")
    rank = F.row_number().over(Window.partitionBy("uid").orderBy(F.col("updated_at").desc()))
    ranked = source.withColumn("_r", rank)
    folder = f"{root}/yearly_deforestation.parquet"
    # newest versions are delivered first, older versions and repeats afterwards
    ranked.where("_r = 1").drop("_r").coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)
    ranked.where("_r > 1").drop("_r").coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)
    ranked.where("_r = 1").drop("_r").coalesce(1).write.mode("append").parquet(folder)

    wh = Warehouse(spark, root, tempfile.mkdtemp(prefix="wh-"))
    stream = zone_totals.stream(wh)
    query = stream.start(wh.path("stream_zone_totals/_checkpoint"))
    query.awaitTermination()
    got = sorted((r.biome, r.id_loi, r.gid, r.year, round(r.area, 12), r.polygons)
                 for r in zone_totals.totals(stream.derived()).collect())
    expected = sorted((r.biome, r.id_loi, r.gid, r.year, round(r.area, 12), r.polygons)
                      for r in jobs.zone_year_area(spark, src_root).collect())
    assert got == expected
    # a restart with nothing new processes nothing and changes nothing
    again = stream.start(wh.path("stream_zone_totals/_checkpoint"))
    again.awaitTermination()
    assert sorted((r.biome, r.id_loi, r.gid, r.year, round(r.area, 12), r.polygons)
                  for r in zone_totals.totals(stream.derived()).collect()) == expected


def test_streaming_features_equals_batch(spark, data_root):
    from canopy.operators import source as S
    from canopy.streaming import features_stream
    root = f"{data_root}/sf0.001"
    streamed = sorted((r.uid, r.id_data_loi_loinames, r.id_period, round(r.area, 12))
                      for r in jobs.streaming_features(spark, root).collect())
    wh = Warehouse(spark, root, tempfile.mkdtemp(prefix="wh-"))
    plan, members = features_stream.scope(wh)
    current = S.latest_source_revision(wh.source())
    batch = features_stream.overlay_rows(current, plan, members, wh.inputs.zone)
    expected = sorted((r.uid, r.id_data_loi_loinames, r.id_period, round(r.area, 12))
                      for r in batch.collect())
    assert streamed == expected and expected


def _version(uid, day, area):
    at = dt.datetime(2024, 1, day)
    return (uid, "amazon", "d2020", "AM", "1", None, area, 4674, at, None)


def test_batches_only_append_until_changes_are_merged(spark):
    folder = tempfile.mkdtemp(prefix="stream-state-")
    stream = LatestVersionStream(spark, folder, f"{folder}/state",
                                 lambda rows: rows.where("area_km > 0").select("uid", F.explode(F.array("area_km", F.col("area_km") * 2)).alias("size")),
                                 "uid bigint, size double", merge_least=8)
    rows = lambda *versions: spark.createDataFrame(list(versions), TB.SCHEMAS["yearly_deforestation"])
    held = lambda: sorted((r.uid, r.size) for r in stream.derived().collect())
    files = lambda: {p: p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet") if p.is_file()}

    stream.add_batch(rows(_version(1, 5, 1.0), _version(2, 5, 4.0), _version(1, 3, 9.0)), 0)
    first = files()
    stream.add_batch(rows(_version(1, 4, 7.0), _version(2, 6, 0.0)), 1)           # an older version; one without derived rows
    assert held() == [(1, 1.0), (1, 2.0)] and first.items() <= files().items()
    stream.add_batch(rows(_version(1, 5, 1.0), _version(2, 5, 4.0)), 2)           # delivered again
    assert held() == [(1, 1.0), (1, 2.0)] and Path(f"{folder}/state/merges").exists()
    stream.add_batch(rows(_version(1, 5, 1.0), _version(2, 5, 4.0)), 2)           # the batch runs again
    stream.add_batch(rows(_version(2, 7, 3.0), _version(3, 1, 5.0)), 3)
    assert held() == [(1, 1.0), (1, 2.0), (2, 3.0), (2, 6.0), (3, 5.0), (3, 10.0)]


def test_many_small_files_make_one_batch(spark, data_root):
    src_root = f"{data_root}/sf0.001"
    root = tempfile.mkdtemp(prefix="stream-root-")
    _copy_tables(spark, src_root, root)
    TB.read_table(spark, src_root, "yearly_deforestation").repartition(6).write.parquet(f"{root}/yearly_deforestation.parquet")
    for job, state in ((jobs.streaming_zone_totals, "stream_zone_totals"), (jobs.streaming_features, "stream_features")):
        folder = tempfile.mkdtemp(prefix="wh-")
        key = lambda rows: sorted(str([round(v, 9) if isinstance(v, float) else v for v in r]) for r in rows.collect())
        assert key(job(spark, root, folder)) == key(job(spark, src_root, tempfile.mkdtemp(prefix="wh-")))
        assert len(list(Path(folder, state, "changes").glob("epoch=*"))) == 1
