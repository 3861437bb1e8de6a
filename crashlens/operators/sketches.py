"""Estimates for very large tables: distinct sites, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import text
from crashlens.operators import sites as site_ops


def approx_sites_by_borough(incidents: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct (street0, street1) sites per borough.

    HyperLogLog++ sketches merge map-side, so each partition ships one small
    fixed-size sketch per borough however many sites it saw.
    """
    key = F.struct(F.col("street0"), text.site_street1(F.col("street1")))
    return incidents.groupBy("borough").agg(
        F.approx_count_distinct(key, relative_error).cast("double").alias("sites_estimate")
    )


def approx_site_incident_quantiles(
    incidents: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Estimated quantiles of the per-site incident counts.

    Sites are counted with one aggregation; the quantiles come from a
    mergeable Greenwald-Khanna summary (``percentile_approx``) whose rank error
    is at most 1/``accuracy`` of the number of sites.
    """
    counts = site_ops.keyed(incidents).groupBy("street0", "street1").agg(F.count(F.lit(1)).alias("n"))
    estimates = counts.agg(
        F.percentile_approx("n", list(quantiles), accuracy).alias("q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("quantile"), F.col("q").alias("estimate"))
    return estimates.select(F.inline(pairs)).select(
        F.col("quantile").cast("double").alias("quantile"), F.col("estimate").cast("long").alias("incidents_estimate")
    )


def heavy_hitter_sites(incidents: DataFrame, min_share: float = 0.01, tracked: int = 65536) -> DataFrame:
    """Sites holding at least ``min_share`` of all incidents, with their estimated share.

    One pass with bounded memory: each task keeps counts of at most ``tracked`` sites in
    a mergeable frequent-items sketch and counts its rows beside it.  Shares are exact
    while there are fewer sites than that, and too high by at most 3.5 / ``tracked`` beyond.
    """
    street0, street1 = F.coalesce("street0", F.lit("")), text.site_street1(F.col("street1"))
    # One text for both names; the length in front tells where the second begins.
    site = F.concat(F.length(street0).cast("string"), F.lit(":"), street0, street1)
    most = int(1.1 / min_share) + 1
    found = incidents.select(site.alias("site")).agg(
        F.expr(f"approx_top_k(site, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    length, names = F.substring_index("item", ":", 1), F.expr("substring(item, instr(item, ':') + 1)")
    share = F.col("count") / F.col("total")
    return found.select("total", F.inline("top")).where(share >= min_share).select(
        F.substring(names, F.lit(1), length.cast("int")).alias("street0"),
        F.substring(names, length.cast("int") + 1, F.length(names)).alias("street1"),
        share.alias("share_estimate"),
    )
