"""Grouped casualty reports over the incident table.

Every report is one hash aggregation: Spark sums and counts map-side, shuffles
one partial row per group and partition, and finishes after the exchange.  The
skew of the largest groups (``unspecified`` is over 40% of rows, one crossing a
tenth) is absorbed by that map-side combine.  Ties in every order are broken by
the group keys, so results are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import measures

MEASURES = ["casualties", "incidents", "casualties_per_incident"]


def grouped_measures(df: DataFrame, keys: Sequence[str | Column], value: Column | None = None) -> DataFrame:
    """Group by ``keys``: casualties = sum of ``value`` (default ``total``),
    incidents = row count, and their ratio."""
    value = F.col("total") if value is None else value
    agg = df.groupBy(*keys).agg(
        F.sum(value).cast("long").alias("casualties"),
        F.count(F.lit(1)).alias("incidents"),
    )
    return agg.withColumn(
        "casualties_per_incident", measures.casualty_ratio(F.col("casualties"), F.col("incidents"))
    )


# Sort orders of the standard reports; ties always fall back to the group keys.
def by_borough_order() -> list[Column]:
    """Most casualties per incident first."""
    return [F.desc("casualties_per_incident"), F.asc("borough")]


def vulnerable_share_order() -> list[Column]:
    """Largest pedestrian and cyclist share first, boroughs without casualties last."""
    return [F.desc_nulls_last("vulnerable_share"), F.asc("borough")]


def by_factor_order() -> list[Column]:
    """Most casualties first."""
    return [F.desc("casualties"), F.asc("factor")]


def by_hour_order() -> list[Column]:
    """Hour of day ascending."""
    return [F.asc("hour")]


def by_hour_and_factor_order() -> list[Column]:
    """Hour ascending, then most casualties first."""
    return [F.asc("hour"), F.desc("casualties"), F.asc("factor")]


def borough_hour_order() -> list[Column]:
    """Borough, then hour ascending."""
    return [F.asc("borough"), F.asc("hour")]


def by_borough(incidents: DataFrame) -> DataFrame:
    """Casualties, incidents and casualties per incident per borough (exact text)."""
    return grouped_measures(incidents, ["borough"]).orderBy(*by_borough_order())


def vulnerable_share_by_borough(incidents: DataFrame) -> DataFrame:
    """Share of each borough's casualties that are pedestrians or cyclists (0 to 1)."""
    agg = incidents.groupBy("borough").agg(
        F.sum(measures.vulnerable_casualties(F.col("pedestrians"), F.col("cyclists"))).cast("long").alias(
            "vulnerable_casualties"
        ),
        F.sum("total").cast("long").alias("casualties"),
    )
    return agg.withColumn(
        "vulnerable_share", measures.casualty_ratio(F.col("vulnerable_casualties"), F.col("casualties"))
    ).orderBy(*vulnerable_share_order())


def by_factor(incidents: DataFrame) -> DataFrame:
    """Casualties, incidents and their ratio per contributing factor (exact text)."""
    return grouped_measures(incidents, ["factor"]).orderBy(*by_factor_order())


def vulnerable_incidents(incidents: DataFrame) -> DataFrame:
    """Incidents with at least one pedestrian or cyclist casualty."""
    return incidents.where((F.col("pedestrians") > 0) | (F.col("cyclists") > 0))


def vulnerable_by_factor(incidents: DataFrame) -> DataFrame:
    """Pedestrian plus cyclist casualties by factor, over incidents that hurt one of them."""
    value = measures.vulnerable_casualties(F.col("pedestrians"), F.col("cyclists"))
    return grouped_measures(vulnerable_incidents(incidents), ["factor"], value).orderBy(*by_factor_order())


def by_hour(incidents: DataFrame) -> DataFrame:
    """Casualties, incidents and their ratio per hour of day that has rows."""
    return grouped_measures(incidents, ["hour"]).orderBy(*by_hour_order())


def by_hour_and_factor(incidents: DataFrame) -> DataFrame:
    """Casualties, incidents and their ratio per (hour, factor) pair that has rows."""
    return grouped_measures(incidents, ["hour", "factor"]).orderBy(*by_hour_and_factor_order())


def factor_by_hour(hour_and_factor: DataFrame, factor: str) -> DataFrame:
    """Rows of :func:`by_hour_and_factor` for one factor (exact text), by hour.

    The filter is on a group key, so Catalyst pushes it below the aggregate and
    into the parquet scan.
    """
    return hour_and_factor.where(F.col("factor") == F.lit(factor)).orderBy("hour")


def glare_by_hour(incidents: DataFrame) -> DataFrame:
    """The hour-by-factor rows for collisions caused by glare."""
    return factor_by_hour(by_hour_and_factor(incidents), "glare")


def alcohol_by_hour(incidents: DataFrame) -> DataFrame:
    """The hour-by-factor rows for collisions involving alcohol."""
    return factor_by_hour(by_hour_and_factor(incidents), "alcohol involvement")


def borough_hour_severity(incidents: DataFrame) -> DataFrame:
    """Casualties, incidents and their ratio per (borough, hour) pair that has rows."""
    return grouped_measures(incidents, ["borough", "hour"]).orderBy(*borough_hour_order())


def factor_share_by_borough(incidents: DataFrame) -> DataFrame:
    """Each factor's share of its borough's incidents.

    The window runs over the aggregated (borough, factor) rows, whose number is
    bounded by boroughs times factors, not by the data volume.
    """
    pairs = incidents.groupBy("borough", "factor").agg(F.count(F.lit(1)).alias("incidents"))
    borough_rows = F.sum("incidents").over(Window.partitionBy("borough"))
    return pairs.select(
        "borough", "factor", "incidents", measures.casualty_ratio(F.col("incidents"), borough_rows).alias("share")
    )


def report_consistency(incidents: DataFrame, site_key: Sequence[Column]) -> DataFrame:
    """Totals of five grouped reports against the table's own totals.

    Each report is aggregated and then summed; the table totals ride along as a
    sixth one-row input, and a window over the six summary rows compares them.
    """
    def summary(name: str, report: DataFrame) -> DataFrame:
        return report.agg(
            F.sum("casualties").cast("long").alias("casualties"),
            F.sum("incidents").cast("long").alias("incidents"),
        ).select(F.lit(name).alias("report"), "casualties", "incidents")

    parts = [
        summary("by_borough", grouped_measures(incidents, ["borough"])),
        summary("by_factor", grouped_measures(incidents, ["factor"])),
        summary("by_hour", grouped_measures(incidents, ["hour"])),
        summary("by_hour_and_factor", grouped_measures(incidents, ["hour", "factor"])),
        summary("by_site", grouped_measures(incidents, list(site_key))),
    ]
    table = incidents.agg(
        F.sum("total").cast("long").alias("casualties"), F.count(F.lit(1)).alias("incidents")
    ).select(F.lit(None).cast("string").alias("report"), "casualties", "incidents")
    union = table
    for part in parts:
        union = union.unionByName(part)
    everything = Window.partitionBy()
    table_cas = F.max(F.when(F.col("report").isNull(), F.col("casualties"))).over(everything)
    table_inc = F.max(F.when(F.col("report").isNull(), F.col("incidents"))).over(everything)
    checked = union.select(
        "report",
        "casualties",
        "incidents",
        (
            (F.coalesce(F.col("casualties"), F.lit(0)) == F.coalesce(table_cas, F.lit(0)))
            & (F.coalesce(F.col("incidents"), F.lit(0)) == F.coalesce(table_inc, F.lit(0)))
        ).alias("consistent"),
    )
    return checked.where(F.col("report").isNotNull())


def borough_month_trend(cleaned_with_dates: DataFrame) -> DataFrame:
    """Casualties and incidents per borough and crash month, with the change in
    incidents from the borough's previous month that has rows.

    ``cleaned_with_dates`` is the cleaned feed with a ``crash_day`` date.  The
    window runs over the aggregated (borough, month) rows, a few hundred per
    borough at most, never over raw rows.
    """
    monthly = cleaned_with_dates.groupBy("borough", F.trunc("crash_day", "month").alias("month")).agg(
        F.sum("total").cast("long").alias("casualties"), F.count(F.lit(1)).alias("incidents")
    )
    previous = F.lag("incidents").over(Window.partitionBy("borough").orderBy("month"))
    return monthly.select(
        "borough", "month", "casualties", "incidents", (F.col("incidents") - previous).alias("incident_change")
    )
