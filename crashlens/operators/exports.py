"""Chart series and GeoJSON map features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import labels, text
from crashlens.operators.sites import hour_slots


def hourly_series(hour_and_factor: DataFrame, measure: str = "incidents") -> DataFrame:
    """Chart data from the hour-by-factor report: per factor, 24 values of
    ``measure`` indexed by hour, 0 for hours the report lacks."""
    return hour_and_factor.groupBy("factor").agg(hour_slots(F.col(measure)).alias("series"))


def factor_hour_series(incidents: DataFrame, measure: str = "incidents") -> DataFrame:
    """Per factor, its incident count (or casualties) in each hour, in one pass
    over the incidents."""
    value = None if measure == "incidents" else F.col("total")
    return incidents.groupBy("factor").agg(hour_slots(value).alias("series"))


def site_labels(sites: DataFrame) -> DataFrame:
    """Marker colour, marker size, title and place link per site."""
    title = labels.site_title(F.col("street0"), F.col("street1"))
    return sites.select(
        "street0",
        "street1",
        labels.severity_color(F.col("casualties_per_incident")).alias("marker_color"),
        labels.volume_size(F.col("incidents")).alias("marker_size"),
        title.alias("title"),
        labels.place_link(title).alias("place_link"),
    )


def feature_struct() -> Column:
    """A GeoJSON Point feature for the site in the current row, as a struct."""
    title = labels.site_title(F.col("street0"), F.col("street1"))
    geometry = F.struct(
        F.lit("Point").alias("type"),
        F.array(F.col("longitude"), F.col("latitude")).alias("coordinates"),
    )
    properties = F.struct(
        labels.volume_size(F.col("incidents")).alias("marker-size"),
        F.lit("car").alias("marker-symbol"),
        labels.severity_color(F.col("casualties_per_incident")).alias("marker-color"),
        title.alias("title"),
        F.col("casualties").cast("long").alias("total casualty"),
        F.col("incidents").cast("long").alias("total incidents"),
        F.col("casualties_per_incident").cast("double").alias("casualty per incident"),
        labels.place_link(title).alias("google map url"),
    )
    return F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"), properties.alias("properties"))


def site_features(sites: DataFrame) -> DataFrame:
    """One GeoJSON feature (JSON text) per site."""
    return sites.select("street0", "street1", F.to_json(feature_struct()).alias("feature"))


def feature_collection(sites: DataFrame, order: list[Column], n: int = 50) -> DataFrame:
    """One row: a FeatureCollection of the first ``n`` sites in ``order``.

    The top-k keeps at most ``n`` rows before anything is gathered, so the
    single collecting task sees at most ``n`` features.
    """
    top = sites.orderBy(*order).limit(n)
    ranked = top.withColumn("_rank", F.row_number().over(Window.orderBy(*order)))
    ranked_features = F.collect_list(F.struct(F.col("_rank"), feature_struct().alias("f")))
    gathered = ranked.agg(F.sort_array(ranked_features).alias("_fs"))
    collection = F.struct(
        F.lit("FeatureCollection").alias("type"),
        F.transform(F.col("_fs"), lambda x: x["f"]).alias("features"),
    )
    return gathered.select(F.to_json(collection).alias("geojson"))


def keyed_sites(sites: DataFrame) -> DataFrame:
    """Site report rows with a missing ``street1`` read as ``''``."""
    return sites.withColumn("street1", text.site_street1(F.col("street1")))

