"""Street networks and hotspot zones, built on the graph operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import geo, text
from crashlens.operators import graph

ZONE_SQ_DISTANCE = 2e-6


def street_links(incidents: DataFrame) -> DataFrame:
    """Crossing rows as links between two different street names (``x``, ``y``),
    with the number of incident rows behind each ordered pair as ``rows``."""
    crossings = incidents.where(
        F.col("street1").isNotNull() & (F.col("street1") != "") & (F.col("street1") != F.col("street0"))
    )
    return crossings.groupBy(F.col("street0").alias("x"), F.col("street1").alias("y")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def street_network_components(incidents: DataFrame) -> DataFrame:
    """Per street on a link: its component (least reachable street name) and the
    component's street count."""
    labels = graph.connected_components(street_links(incidents).select("x", "y"))
    sized = graph.with_component_sizes(labels)
    return sized.select(F.col("node").alias("street"), "component", "component_size")


def street_risk_rank(incidents: DataFrame, **pagerank_options) -> DataFrame:
    """Weighted PageRank of streets; a link's weight counts incidents at both
    name orders of the crossing."""
    links = street_links(incidents)
    undirected = links.groupBy(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).agg(
        F.sum("rows").alias("weight")
    )
    ranks = graph.weighted_pagerank(undirected, **pagerank_options)
    return ranks.select(F.col("node").alias("street"), "score")


def _cells(df: DataFrame, width: float) -> DataFrame:
    return df.withColumns(
        {
            "_cy": geo.grid_cell(F.col("latitude"), width),
            "_cx": geo.grid_cell(F.col("longitude"), width),
        }
    )


def close_pairs(points: DataFrame, max_sq_distance: float) -> DataFrame:
    """Pairs of distinct points (``key`` column, any orderable type) closer than
    ``max_sq_distance``, each pair once as (smaller key, larger key).

    A grid self-join: one side is spread over each 3x3 cell neighbourhood, the
    other stays in its own cell, and the exact test runs on the candidates.
    """
    width = geo.cell_width(max_sq_distance)
    usable = points.where(geo.usable_position(F.col("latitude"), F.col("longitude")))
    here = _cells(usable, width).select(
        F.col("key").alias("a"), F.col("latitude").alias("lat_a"), F.col("longitude").alias("lon_a"), "_cy", "_cx"
    )
    neighbours = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in neighbours])
    around = (
        _cells(usable, width)
        .select("key", "latitude", "longitude", "_cy", "_cx", F.explode(offsets).alias("_o"))
        .select(
            F.col("key").alias("b"),
            F.col("latitude").alias("lat_b"),
            F.col("longitude").alias("lon_b"),
            (F.col("_cy") + F.col("_o.dy")).alias("_cy"),
            (F.col("_cx") + F.col("_o.dx")).alias("_cx"),
        )
    )
    pairs = here.join(around, ["_cy", "_cx"]).where(F.col("a") < F.col("b"))
    distance = geo.squared_distance(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return pairs.where(distance < F.lit(max_sq_distance)).select("a", "b")


def hotspot_zones(
    site_report: DataFrame, more_than: int = 100, max_sq_distance: float = ZONE_SQ_DISTANCE
) -> DataFrame:
    """Group busy sites that lie close together into zones.

    Members are sites with more than ``more_than`` incidents; two are linked
    when closer than ``max_sq_distance``; zones are the connected groups, named
    by their least (street0, street1) member.
    """
    members = (
        site_report.withColumn("street1", text.site_street1(F.col("street1")))
        .where(F.col("incidents") > more_than)
        .dropDuplicates(["street0", "street1"])
        .withColumn("key", F.struct("street0", "street1"))
    )
    # Members at exactly the same position are always linked; each position is
    # collapsed to its least member, the others join it as a star, and only
    # distinct positions are paired, so coincident sites add edges linearly,
    # not as all pairs.
    usable = members.where(geo.usable_position(F.col("latitude"), F.col("longitude")))
    places = usable.groupBy("latitude", "longitude").agg(F.min("key").alias("place"))
    stars = usable.join(places, ["latitude", "longitude"]).where(F.col("key") != F.col("place")).select(
        F.col("key").alias("x"), F.col("place").alias("y")
    )
    near = close_pairs(places.select(F.col("place").alias("key"), "latitude", "longitude"), max_sq_distance)
    links = stars.unionByName(near.select(F.col("a").alias("x"), F.col("b").alias("y")))
    labels = graph.connected_components(links)
    zoned = members.join(labels.select(F.col("node").alias("key"), "component"), "key", "left").withColumn(
        "component", F.coalesce(F.col("component"), F.col("key"))
    )
    totals = zoned.groupBy("component").agg(
        F.count(F.lit(1)).alias("zone_sites"), F.sum("incidents").cast("long").alias("zone_incidents")
    )
    return zoned.join(totals, "component").select(
        "street0",
        "street1",
        F.col("component.street0").alias("zone_street0"),
        F.col("component.street1").alias("zone_street1"),
        "zone_sites",
        "zone_incidents",
    )
