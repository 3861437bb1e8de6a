"""Proximity alerts: match positions to nearby sites by squared distance.

A distance-only join would be a nested loop.  Instead both sides get a grid
cell slightly wider than the radius: each site is copied into its own cell and
the eight around it, each probe looks only in its own cell, and the exact
distance test runs on those candidates.  Every in-range pair is met exactly
once, and the join is an equi-join on (cell_y, cell_x).

The site side is the site report (one row per site, bounded by the street
network, not by the feed volume); Spark's size estimate decides whether to
broadcast it, and adaptive execution falls back to a shuffle join with skew
splitting when it is too large, so the probe side is never shuffled needlessly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import geo, text, times

ALERT_SQ_DISTANCE = 5e-7
WARN_INCIDENTS = 50
DANGER_INCIDENTS = 100

# Alert messages per level.
DANGER_MESSAGE = "DANGER: slow down and be cautious at:"
WARN_MESSAGE = "WARN: keep alert at"
SAFE_MESSAGE = "SAFE: keep eye on the road"

_NEIGHBOURS = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]


def _probe_cells(probes: DataFrame, width: float) -> DataFrame:
    ok = geo.usable_position(F.col("latitude"), F.col("longitude"))
    return probes.withColumns(
        {
            "_cy": F.when(ok, geo.grid_cell(F.col("latitude"), width)),
            "_cx": F.when(ok, geo.grid_cell(F.col("longitude"), width)),
        }
    )


def _site_cells(sites: DataFrame, width: float) -> DataFrame:
    """Each usable site once per cell of its 3x3 neighbourhood."""
    offsets = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy, dx in _NEIGHBOURS])
    usable = sites.where(geo.usable_position(F.col("latitude"), F.col("longitude")))
    spread = usable.select(
        "*",
        geo.grid_cell(F.col("latitude"), width).alias("_sy"),
        geo.grid_cell(F.col("longitude"), width).alias("_sx"),
        F.explode(offsets).alias("_off"),
    )
    return spread.select(
        *sites.columns,
        (F.col("_sy") + F.col("_off.dy")).alias("_cy"),
        (F.col("_sx") + F.col("_off.dx")).alias("_cx"),
    )


def sites_within(probes: DataFrame, sites: DataFrame, max_sq_distance: float = ALERT_SQ_DISTANCE) -> DataFrame:
    """Every (probe, site) pair closer than ``max_sq_distance``, strictly.

    Returns ``probe_id, street0, street1, sq_distance`` plus the site's
    ``incidents``, ``casualties_per_incident``, ``site_latitude``,
    ``site_longitude`` when present.
    """
    width = geo.cell_width(max_sq_distance)
    p = _probe_cells(probes.select("probe_id", "latitude", "longitude"), width)
    s = _site_cells(sites, width)
    s = s.select([F.col(c).alias(f"site_{c}") if c in ("latitude", "longitude") else F.col(c) for c in s.columns])
    pairs = p.join(s, ["_cy", "_cx"], "inner").withColumn(
        "sq_distance",
        geo.squared_distance(
            F.col("latitude"), F.col("longitude"), F.col("site_latitude"), F.col("site_longitude")
        ),
    )
    extra = [c for c in ("incidents", "casualties_per_incident") if c in sites.columns]
    return pairs.where(F.col("sq_distance") < F.lit(max_sq_distance)).select(
        "probe_id", "street0", "street1", "sq_distance", *extra, "site_latitude", "site_longitude"
    )


MAX_CANDIDATES = 4096


def site_candidates(
    sites: DataFrame, max_sq_distance: float = ALERT_SQ_DISTANCE, max_candidates: int = MAX_CANDIDATES
) -> DataFrame:
    """Per grid cell, the sites any position in that cell could be in range of.

    Rows are ``(_cy, _cx, _chunk, _chunks, _sites)``: a cell's candidates are
    gathered into one array, or, when a cell holds more than
    ``max_candidates`` sites, split in the order of their keys into ``_chunks``
    arrays of that size, so no row grows with the data.  Long-running
    jobs build this table once and reuse it.
    """
    width = geo.cell_width(max_sq_distance)
    s = _site_cells(sites, width)
    cell = Window.partitionBy("_cy", "_cx")
    number = F.row_number().over(cell.orderBy("street0", "street1"))
    chunked = s.withColumns(
        {
            "_chunk": F.floor((number - 1) / max_candidates).cast("int"),
            "_chunks": F.ceil(F.count(F.lit(1)).over(cell) / F.lit(float(max_candidates))).cast("int"),
        }
    )
    candidate = F.struct(
        F.col("street0"),
        F.col("street1"),
        F.col("incidents").cast("long").alias("incidents"),
        F.col("casualties_per_incident").cast("double").alias("casualties_per_incident"),
        F.col("latitude").alias("site_latitude"),
        F.col("longitude").alias("site_longitude"),
    )
    return chunked.groupBy("_cy", "_cx", "_chunk", "_chunks").agg(F.collect_list(candidate).alias("_sites"))


def with_cells(positions: DataFrame, max_sq_distance: float = ALERT_SQ_DISTANCE) -> DataFrame:
    """Positions with the cell (``_cy``, ``_cx``) to look them up in :func:`site_candidates`."""
    return _probe_cells(positions, geo.cell_width(max_sq_distance))


def _best_in(sites: Column, max_sq_distance: float, only: Callable[[Column], Column] | None) -> Column:
    """The nearest in-range site of an array of candidates, as a struct ordered
    by (sq_distance, street0, street1 as ''); null when none is in range."""
    lat, lon = F.col("latitude"), F.col("longitude")

    def score(site: Column) -> Column:
        return F.struct(
            geo.squared_distance(lat, lon, site["site_latitude"], site["site_longitude"]).alias("sq_distance"),
            site["street0"].alias("street0"),
            text.site_street1(site["street1"]).alias("_key1"),
            site.alias("site"),
        )

    sites = F.coalesce(sites, F.array())
    scored = F.transform(F.filter(sites, only) if only else sites, score)
    return F.array_min(F.filter(scored, lambda c: c["sq_distance"] < F.lit(max_sq_distance)))


def nearest_site(
    probes: DataFrame,
    sites: DataFrame | None,
    max_sq_distance: float = ALERT_SQ_DISTANCE,
    candidates: DataFrame | None = None,
    only: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Per probe, the nearest site in range; site columns null when there is none.

    ``only`` may state a further condition on a candidate and the probe's columns:
    a site that fails it never hides one that doesn't.

    Probes are left-joined to their cell's first candidate array (see
    :func:`site_candidates`, or pass a prepared ``candidates`` table built with
    the same radius) and the nearest candidate is taken per row with
    ``array_min`` -- no per-probe aggregation, so the probe side stays as it was
    partitioned.  Only when some cell was split into chunks (checked once on
    the small candidate table) do the probes of those cells also meet their
    other chunks, with the minimum taken per probe row for those alone.
    All probe columns are kept.
    """
    width = geo.cell_width(max_sq_distance)
    per_cell = candidates if candidates is not None else site_candidates(sites, max_sq_distance)
    first = per_cell.where(F.col("_chunk") == 0).select("_cy", "_cx", "_chunks", "_sites")
    joined = _probe_cells(probes, width).join(first, ["_cy", "_cx"], "left")
    best = joined.withColumn("_best", _best_in(F.col("_sites"), max_sq_distance, only))
    split = per_cell.agg(F.max("_chunks")).first()[0]
    if split is not None and split > 1:
        single = best.where(F.coalesce(F.col("_chunks"), F.lit(1)) <= 1)
        others = (
            best.where(F.col("_chunks") > 1)
            .withColumn("_row", F.monotonically_increasing_id())
            .withColumn("_chunk", F.explode(F.sequence(F.lit(1), F.col("_chunks") - 1)))
            .drop("_sites")
            .join(per_cell.select("_cy", "_cx", "_chunk", "_sites"), ["_cy", "_cx", "_chunk"], "left")
            .withColumn("_other", _best_in(F.col("_sites"), max_sq_distance, only))
        )
        merged = others.groupBy("_row").agg(
            F.min(F.least(F.col("_best"), F.col("_other"))).alias("_best"),
            *[F.first(c).alias(c) for c in probes.columns],
        )
        best = single.select(*probes.columns, "_best").unionByName(merged.select(*probes.columns, "_best"))
    return best.select(
        *probes.columns,
        F.col("_best.site.street0").alias("street0"),
        F.col("_best.site.street1").alias("street1"),
        F.col("_best.sq_distance").alias("sq_distance"),
        F.col("_best.site.incidents").alias("incidents"),
        F.col("_best.site.casualties_per_incident").alias("casualties_per_incident"),
        F.col("_best.site.site_latitude").alias("site_latitude"),
        F.col("_best.site.site_longitude").alias("site_longitude"),
    )


def alert_level(incidents: Column, warn: int = WARN_INCIDENTS, danger: int = DANGER_INCIDENTS) -> Column:
    """``DANGER`` above ``danger`` incidents, ``WARN`` above ``warn``, else ``SAFE``."""
    return (
        F.when(incidents > danger, F.lit("DANGER"))
        .when(incidents > warn, F.lit("WARN"))
        .otherwise(F.lit("SAFE"))
    )


def level_changes(old: DataFrame, new: DataFrame, warn: int = WARN_INCIDENTS, danger: int = DANGER_INCIDENTS) -> DataFrame:
    """Sites whose alert level differs between two site reports; one that a report lacks has no incidents there."""
    key1, none = text.site_street1(F.col("street1")).alias("street1"), F.lit(0).cast("long")
    both = old.select("street0", key1, F.col("incidents").alias("old_incidents"), none.alias("new_incidents")).unionByName(
        new.select("street0", key1, none.alias("old_incidents"), F.col("incidents").alias("new_incidents"))
    )
    counts = both.groupBy("street0", "street1").agg(*[F.sum(c).alias(c) for c in ("old_incidents", "new_incidents")])
    levels = {f"{report}_level": alert_level(F.col(f"{report}_incidents"), warn, danger) for report in ("old", "new")}
    return counts.withColumns(levels).where("old_level <> new_level")


def alert_message(level: Column) -> Column:
    """The fixed message shown for each alert level."""
    return (
        F.when(level == "DANGER", F.lit(DANGER_MESSAGE))
        .when(level == "WARN", F.lit(WARN_MESSAGE))
        .otherwise(F.lit(SAFE_MESSAGE))
    )


def proximity_alerts(
    probes: DataFrame,
    sites: DataFrame | None,
    max_sq_distance: float = ALERT_SQ_DISTANCE,
    warn: int = WARN_INCIDENTS,
    danger: int = DANGER_INCIDENTS,
    candidates: DataFrame | None = None,
) -> DataFrame:
    """Nearest-site columns plus ``level`` and ``message`` for every probe.

    The level follows the nearest site's incident count only, so a nearer
    quiet site masks a farther busy one.
    """
    nearest = nearest_site(probes, sites, max_sq_distance, candidates)
    level = alert_level(F.col("incidents"), warn, danger)
    return nearest.withColumn("level", level).withColumn("message", alert_message(F.col("level")))


def approach_alerts(tracks: DataFrame, sites: DataFrame, max_sq_distance: float = ALERT_SQ_DISTANCE) -> DataFrame:
    """Nearest-site columns plus ``level`` for every reading of a moving vehicle,
    where only sites ahead of it count.

    A site is ahead if the way to it points less than a right angle off the
    ``heading``.  A vehicle that stands, or whose heading or speed is unknown, has no
    site ahead and is ``SAFE``.
    """
    heading = F.radians("heading")
    moving = (F.col("speed_kmh") > 0) & ~F.isnan("speed_kmh") & ~F.isnan("heading")
    north = F.when(moving, F.cos(heading)).alias("_north")
    directed = tracks.select("*", north, F.sin(heading).alias("_east"), F.cos(F.radians("latitude")).alias("_shrink"))

    def ahead(site: Column) -> Column:
        up, right = site["site_latitude"] - F.col("latitude"), site["site_longitude"] - F.col("longitude")
        return up * F.col("_north") + right * F.col("_shrink") * F.col("_east") > 0

    nearest = nearest_site(directed, sites, max_sq_distance, only=ahead).drop("_north", "_east", "_shrink")
    return nearest.withColumn("level", alert_level(F.col("incidents")))


def alert_payloads(alerts: DataFrame) -> DataFrame:
    """Message and JSON details per alert; the payload is null for ``SAFE``.

    The JSON holds the site name ``A,B``, the squared distance, a map link to
    the site, its incident count, its casualties per incident and the level.
    """
    details = F.struct(
        F.concat(F.col("street0"), F.lit(","), text.site_street1(F.col("street1"))).alias("name"),
        F.col("sq_distance").alias("distance"),
        geo.position_link(F.col("site_latitude"), F.col("site_longitude")).alias("at"),
        F.col("incidents").alias("number_incident"),
        F.col("casualties_per_incident").alias("casualty_per_incident"),
        F.col("level").alias("severity"),
    )
    payload = F.when(F.col("level") != "SAFE", F.to_json(details))
    return alerts.select("probe_id", "level", "message", payload.alias("payload"))


def alert_level_counts(alerts: DataFrame) -> DataFrame:
    """Exactly three rows, one per level, with probe counts and how many had a site.

    One global aggregate over the alerts, then a fixed three-row unpivot, so a
    level with no probes still appears with zeros.
    """
    def counts(level: str) -> list[Column]:
        at = F.col("level") == level
        return [
            F.count_if(at).alias(f"{level}_probes"),
            F.count_if(at & F.col("street0").isNotNull()).alias(f"{level}_with_site"),
        ]

    levels = ["DANGER", "WARN", "SAFE"]
    agg = alerts.agg(*[c for level in levels for c in counts(level)])
    rows = F.array(
        *[
            F.struct(
                F.lit(level).alias("level"),
                F.col(f"{level}_probes").alias("probes"),
                F.col(f"{level}_with_site").alias("with_site"),
            )
            for level in levels
        ]
    )
    return agg.select(F.inline(rows))


def device_danger_exposure(alerts: DataFrame) -> DataFrame:
    """Per device: probes, WARN and DANGER counts and the first DANGER time.

    One aggregation keyed by device; the fleet device that sends 5% of all
    reports is combined map-side like any other.
    """
    danger = F.col("level") == "DANGER"
    return alerts.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("probes"),
        F.count_if(F.col("level") == "WARN").alias("warn"),
        F.count_if(danger).alias("danger"),
        F.min(F.when(danger, F.col("observed_at"))).alias("first_danger_at"),
    )


def danger_windows(alerts: DataFrame) -> DataFrame:
    """Per device and clock hour, the DANGER and WARN alerts it raised."""
    flagged = alerts.where(F.col("level").isin("DANGER", "WARN"))
    return flagged.groupBy("device_id", times.hour_start(F.col("observed_at")).alias("window_start")).agg(
        F.count_if(F.col("level") == "DANGER").alias("danger"),
        F.count_if(F.col("level") == "WARN").alias("warn"),
    )


def probe_position_links(probes: DataFrame) -> DataFrame:
    """A map-search link per probe position (null for a missing or NaN coordinate)."""
    return probes.select("probe_id", geo.position_link(F.col("latitude"), F.col("longitude")).alias("link"))


def site_alert_counts(alerts: DataFrame) -> DataFrame:
    """Per site that is some probe's nearest site: how many probes it put at each level."""
    matched = alerts.where(F.col("street0").isNotNull())
    return matched.groupBy("street0", text.site_street1(F.col("street1")).alias("street1")).agg(
        F.count(F.lit(1)).alias("probes"),
        F.count_if(F.col("level") == "DANGER").alias("danger"),
        F.count_if(F.col("level") == "WARN").alias("warn"),
        F.count_if(F.col("level") == "SAFE").alias("safe"),
    )


def device_site_exposure(
    probes: DataFrame,
    sites: DataFrame,
    more_than: int = DANGER_INCIDENTS,
    max_sq_distance: float = ALERT_SQ_DISTANCE,
) -> DataFrame:
    """Per device and calendar day, how many distinct busy sites (more than
    ``more_than`` incidents) its positions came within range of, nearest or not.

    Built on the grid range join; the distinct (device, day, site) triples are
    combined map-side before the shuffle, so a device that sends a large share
    of all positions costs no more than its distinct sites.
    """
    busy = sites.where(F.col("incidents") > more_than)
    pairs = sites_within(probes.select("probe_id", "latitude", "longitude"), busy, max_sq_distance)
    dated = pairs.join(probes.select("probe_id", "device_id", F.to_date("observed_at").alias("day")), "probe_id")
    seen = dated.groupBy("device_id", "day", "street0", text.site_street1(F.col("street1")).alias("street1")).agg(
        F.count(F.lit(1)).alias("positions")
    )
    return seen.groupBy("device_id", "day").agg(
        F.count(F.lit(1)).alias("busy_sites"), F.sum("positions").cast("long").alias("positions_in_range")
    )
