"""Zone boundaries: GeoJSON features keyed by postal code.

Geometries stay JSON text: polygons and multi-polygons nest to different depths, and the
jobs only carry them to the map, never evaluate them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Schema of a GeoJSON FeatureCollection file, keeping each geometry as JSON text.
GEOJSON_SCHEMA = (
    "features ARRAY<STRUCT<id: BIGINT, properties: STRUCT<postalCode: STRING, name: STRING>, "
    "geometry: STRING>>"
)


def read_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Boundary features as rows ``(feature_id, properties, geometry)``.

    A ``.parquet`` path is read as a feature table; any other path as GeoJSON
    FeatureCollection files (one JSON document per file).
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    raw = spark.read.schema(GEOJSON_SCHEMA).option("multiLine", "true").json(path)
    return raw.select(F.explode("features").alias("f")).select(
        F.col("f.id").alias("feature_id"),
        F.col("f.properties").alias("properties"),
        F.col("f.geometry").alias("geometry"),
    )


def boundaries_by_code(features: DataFrame, key: str = "postalCode") -> DataFrame:
    """One row per postal code text (compared exactly, spaces kept).

    ``geometries`` lists the code's non-NULL geometry texts sorted ascending, repeats kept;
    ``feature_count`` counts its features, NULL geometries included. Features without
    properties or without a code are left out. Collecting per code keeps a later join
    from multiplying report rows when a code has several features.
    """
    code = F.col("properties").getField(key)
    return (
        features.where(code.isNotNull())
        .groupBy(code.alias("postal_code"))
        .agg(
            F.array_sort(F.collect_list("geometry")).alias("geometries"),
            F.count(F.lit(1)).alias("feature_count"),
        )
    )
