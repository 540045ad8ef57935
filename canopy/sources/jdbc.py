"""Reading a year's clearing polygons from a relational database over JDBC.

The remote table is read in parallel slices of ``uid`` (``partitionColumn``), the class filter
and the column list are pushed into the remote query by Spark, and geometry arrives as WKB bytes
(the caller's ``geometry_expr`` turns the database's geometry column into WKB, for example
``ST_AsBinary(geom)`` on PostGIS). Credentials come from the caller's connection properties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators.catalog import clearing_class


def remote_scan(spark: SparkSession, url: str, table: str, year: int | None = None,
                properties: dict | None = None, geometry_expr: str = "geom",
                num_partitions: int = 64, columns=("uid", "class_name")) -> DataFrame:
    """Polygons of ``table`` (uid, class_name, geom as WKB), optionally only the clearing class
    of ``year``. Reads ``num_partitions`` uid ranges in parallel."""
    props = dict(properties or {})
    cols = ", ".join([*columns, f"{geometry_expr} AS geom"])
    query = f"(SELECT {cols} FROM {table}) src"
    bounds = (spark.read.jdbc(url, f"(SELECT MIN(uid) AS lo, MAX(uid) AS hi FROM {table}) b",
                              properties=props).first())
    if bounds is None or bounds[0] is None:
        df = spark.read.jdbc(url, query, properties=props)
    else:
        df = spark.read.jdbc(url, query, column="uid", lowerBound=int(bounds[0]),
                             upperBound=int(bounds[1]) + 1, numPartitions=num_partitions,
                             properties=props)
    df = df.select(*[F.col(c.upper()).alias(c) if c.upper() in df.columns else F.col(c)
                     for c in [*columns, "geom"]])
    if year is not None:
        df = df.where(F.col("class_name") == clearing_class(F.lit(year)))
    return df


def year_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a named temporary view (replacing any earlier one) and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
