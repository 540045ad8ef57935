"""Source connectors: JDBC slices against an embedded database, and the named year view."""
import pytest
from pyspark.sql import functions as F

from canopy.functions import geometry as G
from canopy.sources import jdbc


def test_remote_scan_reads_slices_and_filters(spark, tmp_path):
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    # made-up source rows: ten squares, alternating clearing years
    rows = spark.range(1, 11).select(
        F.col("id").alias("uid"),
        F.when(F.col("id") % 2 == 0, "d2020").otherwise("d2021").alias("class_name"),
        G.from_text(F.format_string("POLYGON((%d 0,%d 0,%d 1,%d 1,%d 0))", "id",
                                    F.col("id") + 1, F.col("id") + 1, "id", "id")).alias("geom"))
    upper = rows.select(*[F.col(c).alias(c.upper()) for c in rows.columns])
    (upper.write.format("jdbc").mode("overwrite").options(url=url, dbtable="SOURCE_POLYGONS", **props)
     .option("createTableColumnTypes", "CLASS_NAME VARCHAR(16)").save())
    got = jdbc.remote_scan(spark, url, "SOURCE_POLYGONS", 2020, props, num_partitions=3)
    assert got.rdd.getNumPartitions() == 3
    out = sorted((r.uid, r.a) for r in got.select("uid", G.area("geom").alias("a")).collect())
    assert out == [(2, 1.0), (4, 1.0), (6, 1.0), (8, 1.0), (10, 1.0)]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "class_name" in plan.lower()


def test_year_view_replaces(spark):
    jdbc.year_view(spark.range(3), "clearing_year")
    jdbc.year_view(spark.range(5), "clearing_year")
    assert spark.table("clearing_year").count() == 5
