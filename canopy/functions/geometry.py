"""Geometry functions as Spark Column expressions.

Geometry is stored as WKB in ``BinaryType`` columns. The per-row geometry work (validity
repair, predicates, intersections) is done by JTS, which ships with PySpark, through a handful
of Java UDFs in ``java/GeoUdfs.java``. They run inside the executor JVM, so rows never cross
into Python. The Java source is compiled once per source version by the session's own Java into a cache
folder and added to the session with ``ADD JAR``, which also ships it to every executor. On
machines without a JDK, point the ``canopy.geo.jar`` setting at a prebuilt jar.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

PREFIX = "cnp_"
JAR_SETTING = "canopy.geo.jar"
_SOURCE = Path(__file__).with_name("java") / "GeoUdfs.java"
_REGISTERED_FLAG = "canopy.geo.registered"
_NEEDED_CLASSES = ("org.locationtech.jts.geom.Geometry", "org.apache.spark.sql.api.java.UDF1",
                   "org.apache.spark.sql.SparkSession", "org.apache.spark.sql.Row",
                   "scala.collection.Seq")


def _cache_root() -> Path:
    root = os.environ.get("CANOPY_CACHE_DIR") or os.path.join(
        os.environ.get("XDG_CACHE_HOME", os.path.expanduser("~/.cache")), "canopy"
    )
    return Path(root)


def _class_path(spark: SparkSession) -> str:
    """Class path the running JVM can really load Spark and JTS from: its own class path plus
    the places it loaded the classes the geometry functions need from."""
    jvm = spark.sparkContext._jvm
    entries = [e for e in jvm.System.getProperty("java.class.path").split(os.pathsep) if e]
    loader = jvm.Thread.currentThread().getContextClassLoader()
    for name in _NEEDED_CLASSES:
        source = jvm.java.lang.Class.forName(name, False, loader).getProtectionDomain() \
            .getCodeSource()
        if source is not None:
            entries.append(jvm.java.io.File(source.getLocation().toURI()).getPath())
    return os.pathsep.join(dict.fromkeys(entries))


def build_jar(spark: SparkSession) -> Path:
    """Compile the geometry functions into a jar, reusing an earlier build of the same source.

    The compiler runs inside the JVM of the session, so it sees the jars that the session sees.
    """
    source = _SOURCE.read_bytes()
    digest = hashlib.sha256(source).hexdigest()[:16]
    target = _cache_root() / digest / "canopy-geo.jar"
    if target.exists():
        return target
    target.parent.mkdir(parents=True, exist_ok=True)
    work = Path(tempfile.mkdtemp(prefix="canopy-geo-", dir=target.parent))
    classes = work / "classes"
    classes.mkdir()
    jvm = spark.sparkContext._jvm
    compiler = jvm.javax.tools.ToolProvider.getSystemJavaCompiler()
    if compiler is None:
        raise RuntimeError(f"this Java has no compiler; set {JAR_SETTING} to a prebuilt jar")
    options = ["-proc:none", "-nowarn", "-encoding", "UTF-8", "--release", "17",
               "-cp", _class_path(spark), "-d", str(classes), str(_SOURCE)]
    args = spark.sparkContext._gateway.new_array(jvm.java.lang.String, len(options))
    for i, option in enumerate(options):
        args[i] = option
    messages = jvm.java.io.ByteArrayOutputStream()
    call = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    call[2], call[3] = messages, args
    # Through the interface: the compiler's own class is not open to callers.
    run = _method(jvm.java.lang.Class.forName("javax.tools.Tool"), "run")
    if run.invoke(compiler, call) != 0:
        raise RuntimeError(f"compiling the geometry functions failed:\n{messages.toString()}")
    built = work / "canopy-geo.jar"
    with zipfile.ZipFile(built, "w", zipfile.ZIP_DEFLATED) as jar:
        for path in sorted(classes.rglob("*.class")):
            jar.write(path, path.relative_to(classes))
    os.replace(built, target)
    shutil.rmtree(work, ignore_errors=True)
    return target


def register(spark: SparkSession) -> None:
    """Make the geometry functions callable in this session (idempotent)."""
    if spark.conf.get(_REGISTERED_FLAG, "false") == "true":
        return
    jar = spark.conf.get(JAR_SETTING, None) or str(build_jar(spark))
    spark.sql(f"ADD JAR '{jar}'")
    jvm = spark.sparkContext._jvm
    loader = spark._jsparkSession.sharedState().jarClassLoader()
    cls = jvm.java.lang.Class.forName("canopy.geo.GeoUdfs", True, loader)
    jvm.Thread.currentThread().setContextClassLoader(loader)
    # Static call through reflection so the class comes from the session's jar loader.
    method = _method(cls, "register")
    args = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 2)
    args[0] = spark._jsparkSession
    args[1] = PREFIX
    method.invoke(None, args)
    spark.conf.set(_REGISTERED_FLAG, "true")


def _method(cls, name: str):
    for m in cls.getMethods():
        if m.getName() == name:
            return m
    raise RuntimeError(f"{cls.getName()} has no method {name}")


def _call(name: str, *cols) -> Column:
    return F.call_function(PREFIX + name, *[F.col(c) if isinstance(c, str) else c for c in cols])


def describe(geom) -> Column:
    """Struct of kind, empty, valid, parts, holes, vertices, xmin, ymin, xmax, ymax, area."""
    return _call("describe", geom)


def measure(geom) -> Column:
    """The struct of ``describe`` with ``valid`` left null, which is much faster for large shapes."""
    return _call("measure", geom)


def repair(geom) -> Column:
    """Valid MultiPolygon WKB; null for null, unparseable or non-polygonal input."""
    return _call("repair", geom)


def area(geom) -> Column:
    """Planar area in coordinate units (square degrees for longitude/latitude)."""
    return _call("area", geom)


def ellipsoid_area_km2(geom) -> Column:
    """Area on the GRS80 ellipsoid in square kilometres."""
    return _call("ellipsoid_area_km2", geom)


def centroid(geom) -> Column:
    """Struct (x, y) of the area-weighted centroid."""
    return _call("centroid", geom)


def to_multi(geom) -> Column:
    """Struct (geom, type_before): Polygon wrapped as MultiPolygon, MultiPolygon unchanged."""
    return _call("to_multi", geom)


def polygon_parts(geom) -> Column:
    """Struct (geom, parts, area) holding only the polygonal parts."""
    return _call("polygon_parts", geom)


def canonical(geom) -> Column:
    """WKB that is equal for equal polygonal point sets."""
    return _call("canonical", geom)


def simplify(geom, tolerance) -> Column:
    """Shape within ``tolerance`` (Hausdorff) of the input, never with more vertices."""
    tol = tolerance if isinstance(tolerance, Column) else F.lit(float(tolerance))
    return _call("simplify", geom, tol)


def subdivide(geom, max_vertices) -> Column:
    """Array of WKB pieces with at most ``max_vertices`` vertices each."""
    mv = max_vertices if isinstance(max_vertices, Column) else F.lit(int(max_vertices))
    return _call("subdivide", geom, mv)


def relate(geom, zone) -> Column:
    """Array of zero or one struct (covered, area) for shapes sharing at least one point."""
    return _call("relate", geom, zone)


def overlay(geom, zone) -> Column:
    """Array of zero or one struct (covered, geom, area): the part of geom inside zone."""
    return _call("overlay", geom, zone)


def clip(geom, zone) -> Column:
    """Array of zero or one struct (geom, dim, area): raw intersection of the shapes."""
    return _call("clip", geom, zone)


def intersection_polygons(geom, other) -> Column:
    """Polygonal part of the intersection as MultiPolygon WKB."""
    return _call("intersection_polygons", geom, other)


def distance(geom, other) -> Column:
    """Planar distance between two shapes."""
    return _call("distance", geom, other)


def distance_outside(geom, zone, limit) -> Column:
    """Array of zero or one distance, for shapes that share no area and lie within ``limit``."""
    return _call("distance_outside", geom, zone, F.lit(float(limit)))


def clip_to_box(geom, xmin, ymin, xmax, ymax) -> Column:
    """Part of geom inside a box as a MultiPolygon; null when it has no area there."""
    return _call("clip_to_box", geom, xmin, ymin, xmax, ymax)


def overlaps(members, place) -> Column:
    """Array of struct (uid_a, uid_b, overlap_area, share) of shapes gathered by ``spatial.gathered``."""
    return _call("overlaps", members, place)


def touch_links(members, place) -> Column:
    """Array of struct (src, dst) that joins gathered shapes which touch, directly or through others."""
    return _call("touch_links", members, place)


def growth_steps(members, place, distance, first) -> Column:
    """Array of struct (uid, front_year, from) of gathered shapes near one of an earlier year."""
    return _call("growth_steps", members, place, F.lit(float(distance)), first)


def shared_border(geom, other) -> Column:
    """Array of zero or one struct (shared_length, overlap)."""
    return _call("shared_border", geom, other)


def union_agg(geom) -> Column:
    """Aggregate: union of polygonal shapes as one MultiPolygon (partial unions map-side)."""
    return _call("union_agg", geom)


def from_text(wkt) -> Column:
    """WKB from WKT text."""
    return _call("from_text", wkt)


def as_text(geom) -> Column:
    """WKT text of WKB."""
    return _call("as_text", geom)
