"""Site reports: a site is a (street0, street1) pair, ``street1`` null read as ``''``.

The borough is not part of the key, so a pair of names that cross in two
boroughs is one site.  Site aggregates shuffle one partial row per site and
partition; the hot crossing (a tenth of all rows) is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import measures, text
from crashlens.operators.reports import grouped_measures

SITE_KEY = ["street0", "street1"]
DANGER_INCIDENTS = 100


def by_severity() -> list[Column]:
    """Most casualties per incident first; ties by site key."""
    return [F.desc("casualties_per_incident"), F.asc("street0"), F.asc("street1")]


def by_incidents() -> list[Column]:
    """Most incidents first; ties by site key."""
    return [F.desc("incidents"), F.asc("street0"), F.asc("street1")]


def keyed(incidents: DataFrame) -> DataFrame:
    """Incidents with ``street1`` read as ``''`` where missing."""
    return incidents.withColumn("street1", text.site_street1(F.col("street1")))


def _site_aggregate(incidents: DataFrame) -> DataFrame:
    agg = keyed(incidents).groupBy(*SITE_KEY).agg(
        F.sum("total").cast("long").alias("casualties"),
        F.count(F.lit(1)).alias("incidents"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
    )
    return agg.withColumn(
        "casualties_per_incident", measures.casualty_ratio(F.col("casualties"), F.col("incidents"))
    )


def by_site(incidents: DataFrame) -> DataFrame:
    """Per site: casualties, incidents, mean position, casualties per incident;
    most severe first."""
    return _site_aggregate(incidents).orderBy(*by_severity())


def busiest_sites(sites: DataFrame) -> DataFrame:
    """All sites, most incidents first."""
    return sites.orderBy(*by_incidents())


def dangerous_sites(sites: DataFrame, more_than: int = DANGER_INCIDENTS) -> DataFrame:
    """Sites with strictly more than ``more_than`` incidents, most severe first."""
    return sites.where(F.col("incidents") > more_than).orderBy(*by_severity())


def top_sites(ranked: DataFrame, order: list[Column], n: int = 10) -> DataFrame:
    """The leading ``n`` rows of a ranking (at most ``n``); planned as a top-k,
    so each partition keeps only its own ``n`` best rows."""
    return ranked.orderBy(*order).limit(n)


def leading_sites(sites: DataFrame, more_than: int = DANGER_INCIDENTS) -> DataFrame:
    """The busiest site and the most dangerous site, tagged by ``ranking``.

    Both are top-1 selections over the same aggregate; at most two rows.
    """
    busiest = top_sites(sites, by_incidents(), 1).select(F.lit("busiest").alias("ranking"), *sites.columns)
    dangerous = top_sites(sites.where(F.col("incidents") > more_than), by_severity(), 1).select(
        F.lit("dangerous").alias("ranking"), *sites.columns
    )
    return busiest.unionByName(dangerous)


def _at_sites(incidents: DataFrame, chosen: DataFrame) -> DataFrame:
    """Incidents at the chosen sites, tagged with their ranking.

    ``chosen`` is at most two rows (a top-1 per ranking), so broadcasting it is
    bounded and the large side is never shuffled for the match.
    """
    return keyed(incidents).join(F.broadcast(chosen.select("ranking", *SITE_KEY)), SITE_KEY, "inner")


def site_by_factor(incidents: DataFrame, chosen: DataFrame) -> DataFrame:
    """Factors of the incidents at each chosen site, most incidents first."""
    report = grouped_measures(_at_sites(incidents, chosen), ["ranking", *SITE_KEY, "factor"])
    return report.orderBy("ranking", F.desc("incidents"), "factor")


def site_by_hour(incidents: DataFrame, chosen: DataFrame) -> DataFrame:
    """Hours of the incidents at each chosen site."""
    report = grouped_measures(_at_sites(incidents, chosen), ["ranking", *SITE_KEY, "hour"])
    return report.orderBy("ranking", "hour")


def incidents_at_site(incidents: DataFrame, street0: str, street1: str) -> DataFrame:
    """Every incident at one site key, exact and order-sensitive.

    The names are compared as Column values, never pasted into SQL text, so
    quotes and apostrophes need no escaping.  Rows come back unchanged.
    """
    return incidents.where(
        (F.col("street0") == F.lit(street0)) & (text.site_street1(F.col("street1")) == F.lit(street1))
    )


def incidents_at_sites(incidents: DataFrame, chosen: DataFrame) -> DataFrame:
    """Every incident whose key matches a row of ``chosen`` (a bounded set of
    sites); rows come back unchanged, ``street1`` as stored."""
    keys = chosen.select(F.col("street0").alias("_s0"), F.col("street1").alias("_s1"))
    condition = (F.col("street0") == F.col("_s0")) & (text.site_street1(F.col("street1")) == F.col("_s1"))
    return incidents.join(F.broadcast(keys), condition, "left_semi")


def site_factor_breakdown(incidents: DataFrame) -> DataFrame:
    """Casualties, incidents and their ratio per site and factor; the hot site is combined map-side like any other."""
    return grouped_measures(keyed(incidents), [*SITE_KEY, "factor"])


def site_hour_breakdown(incidents: DataFrame) -> DataFrame:
    """Casualties, incidents and their ratio per site and hour of day."""
    return grouped_measures(keyed(incidents), [*SITE_KEY, "hour"])


def split_site_candidates(incidents: DataFrame) -> DataFrame:
    """Crossings recorded under both name orders, with the row count of each order.

    Both sides of the join are per-site aggregates, so the join is between two
    small tables whatever the input size.
    """
    counts = (
        incidents.where(F.col("street1").isNotNull() & (F.col("street1") != ""))
        .groupBy("street0", "street1")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ab = counts.where(F.col("street0") > F.col("street1")).select(
        F.col("street0").alias("street_a"), F.col("street1").alias("street_b"), F.col("n").alias("incidents_ab")
    )
    ba = counts.where(F.col("street0") < F.col("street1")).select(
        F.col("street1").alias("street_a"), F.col("street0").alias("street_b"), F.col("n").alias("incidents_ba")
    )
    return ab.join(ba, ["street_a", "street_b"], "inner")


def vulnerable_site_hotspots(incidents: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` sites with most pedestrian and cyclist casualties."""
    hurt = keyed(incidents).where((F.col("pedestrians") > 0) | (F.col("cyclists") > 0))
    agg = hurt.groupBy(*SITE_KEY).agg(
        F.sum(measures.vulnerable_casualties(F.col("pedestrians"), F.col("cyclists")))
        .cast("long")
        .alias("vulnerable_casualties"),
        F.count(F.lit(1)).alias("incidents"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
    )
    order = [F.desc("vulnerable_casualties"), F.desc("incidents"), F.asc("street0"), F.asc("street1")]
    return agg.orderBy(*order).limit(n)


def borough_top_sites(incidents: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest sites within each borough, ranked without gaps or ties.

    A ``row_number() <= n`` filter lets Spark insert a per-partition group
    limit before the window's shuffle, so each borough ships at most ``n``
    candidates per partition.
    """
    agg = keyed(incidents).groupBy("borough", *SITE_KEY).agg(
        F.count(F.lit(1)).alias("incidents"), F.sum("total").cast("long").alias("casualties")
    )
    ranking = Window.partitionBy("borough").orderBy(F.desc("incidents"), F.asc("street0"), F.asc("street1"))
    ranked = agg.withColumn("rank", F.row_number().over(ranking))
    return ranked.where(F.col("rank") <= n).select(
        "borough", "rank", "street0", "street1", "incidents", "casualties"
    )


def hour_slots(value: Column | None = None) -> Column:
    """An aggregate giving a 24-element array: per hour of day, the row count
    (or the sum of ``value``), 0 where no row falls in that hour.

    Built from 24 conditional sums, so it is one map-side-combined aggregation
    with a fixed-size buffer per group and never collects rows.
    """
    slots = []
    for h in range(24):
        if value is None:
            slots.append(F.count_if(F.col("hour") == h))
        else:
            slots.append(F.sum(F.when(F.col("hour") == h, value).otherwise(F.lit(0))).cast("long"))
    return F.array(*slots)


def dangerous_site_hourly_series(incidents: DataFrame, more_than: int = DANGER_INCIDENTS) -> DataFrame:
    """Per site with more than ``more_than`` incidents, its incidents in each hour."""
    agg = keyed(incidents).groupBy(*SITE_KEY).agg(
        F.count(F.lit(1)).alias("incidents"), hour_slots().alias("series")
    )
    return agg.where(F.col("incidents") > more_than).select(*SITE_KEY, "series")


def merge_site_report(report: DataFrame, new_incidents: DataFrame) -> DataFrame:
    """Fold a batch of new incidents into a site report.

    Per key (``street1`` null read as ``''`` on both sides): casualties and
    incidents add up, mean positions are re-weighted by incident counts, and
    the ratio is recomputed.  Sites without new rows keep their values as they
    were.  The batch is aggregated per site before the full outer join, so the
    join is between two per-site tables.
    """
    old = (
        report.withColumn("street1", text.site_street1(F.col("street1")))
        .dropDuplicates(SITE_KEY)
        .select(
            *SITE_KEY,
            F.col("casualties").alias("o_cas"),
            F.col("incidents").alias("o_inc"),
            F.col("latitude").alias("o_lat"),
            F.col("longitude").alias("o_lon"),
            F.col("casualties_per_incident").alias("o_ratio"),
        )
    )
    new = keyed(new_incidents).groupBy(*SITE_KEY).agg(
        F.sum("total").cast("long").alias("n_cas"),
        F.count(F.lit(1)).alias("n_inc"),
        F.sum("latitude").alias("n_lat"),
        F.sum("longitude").alias("n_lon"),
    )
    merged = old.join(new, SITE_KEY, "full")
    unchanged = F.col("n_inc").isNull()
    incidents = F.coalesce(F.col("o_inc"), F.lit(0)) + F.coalesce(F.col("n_inc"), F.lit(0))
    casualties = F.coalesce(F.col("o_cas"), F.lit(0)) + F.coalesce(F.col("n_cas"), F.lit(0))

    def position(old_mean: str, new_sum: str) -> F.Column:
        weighted = F.coalesce(F.col(old_mean) * F.col("o_inc"), F.lit(0.0)) + F.col(new_sum)
        return F.when(unchanged, F.col(old_mean)).otherwise(weighted / incidents)

    return merged.select(
        *SITE_KEY,
        casualties.cast("long").alias("casualties"),
        incidents.cast("long").alias("incidents"),
        position("o_lat", "n_lat").alias("latitude"),
        position("o_lon", "n_lon").alias("longitude"),
        F.when(unchanged, F.col("o_ratio"))
        .otherwise(measures.casualty_ratio(casualties, incidents))
        .alias("casualties_per_incident"),
    )
