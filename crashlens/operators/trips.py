"""Vehicle tracks: trips, and the dangerous sites they passed.

Readings are cut into pieces per vehicle and day, which is where the rows are
shuffled; even a vehicle that sends a large share of them has one day in a task.
Pieces are few, and are put together into trips in a second step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import geo, text, times
from crashlens.operators import proximity
from crashlens.session import materialize

TRIP_GAP_MINUTES = 10
HARD_BRAKING = 7.061  # km/h per second: a fifth of the acceleration of free fall
_ALL_IN_ONE = 2**31 - 1


def _passed(sites: Column) -> Column:
    """The distinct sites of several lists, in a grouped column."""
    return F.array_distinct(F.flatten(F.collect_set(sites)))


def _with_passed_sites(tracks: DataFrame, sites: DataFrame, gap_minutes: int, max_sq_distance: float) -> DataFrame:
    """One row per trip, with the ``sites`` that it ``passed``."""
    # All sites around a cell of some 80 metres: they fit in one row.
    busy = proximity.site_candidates(sites, max_sq_distance, _ALL_IN_ONE)
    cells = proximity.with_cells(tracks.where(geo.usable_position(F.col("latitude"), F.col("longitude"))), max_sq_distance)
    in_range = F.filter(
        "_sites",
        lambda s: geo.squared_distance(F.col("latitude"), F.col("longitude"), s["site_latitude"], s["site_longitude"]) < max_sq_distance,
    )
    passed = F.transform(in_range, lambda s: F.struct(s["street0"].alias("street0"), s["street1"].alias("street1"), s["incidents"].alias("incidents")))
    readings = cells.join(busy.select("_cy", "_cx", "_sites"), ["_cy", "_cx"], "left").select(
        "vehicle_id",
        F.to_date("observed_at").alias("day"),
        F.struct("observed_at", "point_id", "latitude", "longitude").alias("at"),
        F.when(F.size(passed) > 0, passed).alias("passed"),
    )

    def goes_on(before: str, now: str) -> Column:
        return F.col(f"{now}.observed_at") <= F.col(f"{before}.observed_at") + F.expr(f"INTERVAL {gap_minutes} MINUTES")

    def way(before: str, now: str) -> Column:
        return geo.great_circle_km(*[F.col(f"{end}.{c}") for end in (before, now) for c in ("latitude", "longitude")])

    day = Window.partitionBy("vehicle_id", "day").orderBy("at")
    same = F.coalesce(goes_on("before", "at"), F.lit(False))
    pieces = (
        readings.withColumn("before", F.lag("at").over(day))
        .withColumns({"km": F.when(same, way("before", "at")).otherwise(0.0), "starts": (~same).cast("int")})
        .withColumn("piece", F.sum("starts").over(day))
        .groupBy("vehicle_id", "day", "piece")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.sum("km").alias("km"), _passed(F.col("passed")).alias("passed"))
    )

    vehicle = Window.partitionBy("vehicle_id").orderBy("first")
    same = F.coalesce(goes_on("before", "first"), F.lit(False))
    return (
        pieces.withColumn("before", F.lag("last").over(vehicle))
        .withColumns({"km": F.col("km") + F.when(same, way("before", "first")).otherwise(0.0), "starts": (~same).cast("int")})
        .withColumn("trip", F.sum("starts").over(vehicle))
        .groupBy("vehicle_id", "trip")
        .agg(
            F.min("first.observed_at").alias("started_at"),
            F.max("last.observed_at").alias("ended_at"),
            F.sum("km").alias("distance_km"),
            _passed(F.col("passed")).alias("passed"),
        )
    )


def trips(
    tracks: DataFrame,
    sites: DataFrame,
    gap_minutes: int = TRIP_GAP_MINUTES,
    more_than: int = proximity.DANGER_INCIDENTS,
    max_sq_distance: float = proximity.ALERT_SQ_DISTANCE,
) -> DataFrame:
    """One row per trip: when it began and ended, its length, and the dangerous sites it passed.

    A trip ends when the vehicle's next reading is more than ``gap_minutes`` later.
    Readings without a position are left out; late and repeated ones take their
    place in time.  A site with more than ``more_than`` incidents counts once per trip,
    if any reading was in range of it.
    """
    whole = _with_passed_sites(tracks, sites.where(F.col("incidents") > more_than), gap_minutes, max_sq_distance)
    incidents = F.aggregate("passed", F.lit(0).cast("long"), lambda total, site: total + site["incidents"])
    return whole.select(
        "vehicle_id",
        "started_at",
        "ended_at",
        "distance_km",
        F.size("passed").cast("long").alias("danger_sites"),
        incidents.alias("danger_incidents"),
    )


def site_crash_rates(
    tracks: DataFrame, sites: DataFrame, gap_minutes: int = TRIP_GAP_MINUTES, max_sq_distance: float = proximity.ALERT_SQ_DISTANCE
) -> DataFrame:
    """Each site's incidents against what the trips that pass it would lead one to expect; the greatest excess first.

    The expected number is the passes times the incidents per pass over all sites that
    any trip passes.  Sites that none passes have no expectation.
    """
    passed = _with_passed_sites(tracks, sites, gap_minutes, max_sq_distance).select(F.explode("passed").alias("site"))
    passes = passed.groupBy("site.street0", "site.street1").agg(F.count(F.lit(1)).alias("passes"))
    same = (F.col("s.street0") == F.col("p.street0")) & F.col("s.street1").eqNullSafe(F.col("p.street1"))
    counted = sites.alias("s").join(passes.alias("p"), same, "left").select(
        "s.street0", "s.street1", F.coalesce("passes", F.lit(0)).alias("passes"), "s.incidents"
    )
    counted = materialize(counted, "site_passes")
    total = counted.where("passes > 0").agg(F.sum("incidents").alias("incidents"), F.sum("passes").alias("passes")).first()
    rate = total.incidents / total.passes if total.passes else 0.0
    expected = F.when(F.col("passes") > 0, F.col("passes") * F.lit(float(rate)))
    return (
        counted.withColumn("expected", expected)
        .withColumns({"excess": F.col("incidents") - F.col("expected"), "relative_rate": F.when(F.col("expected") > 0, F.col("incidents") / F.col("expected"))})
        .orderBy(F.desc_nulls_last("excess"), "street0", text.site_street1(F.col("street1")))
    )


def hard_braking_sites(
    tracks: DataFrame,
    sites: DataFrame,
    least_drop: float = HARD_BRAKING,
    most_seconds: int = 10,
    max_sq_distance: float = proximity.ALERT_SQ_DISTANCE,
) -> DataFrame:
    """Per site, the readings that are nearest to it and how many of them are hard brakings; most of these first.

    A reading is one if the vehicle's speed fell by ``least_drop`` km/h per second or more
    since its reading before, at most ``most_seconds`` earlier.  Of readings of one vehicle
    at one time, that with the least ``point_id`` counts.  Readings without a position or
    speed are left out.
    """
    speed, time = F.col("speed_kmh"), F.col("observed_at")
    known = tracks.where(geo.usable_position(F.col("latitude"), F.col("longitude")) & speed.isNotNull() & ~F.isnan(speed))
    # Vehicles are cut into hours, so none is one task's work; the last seconds of an hour are also in the next one.
    hour, soon = times.hour_start(time), times.hour_start(time + F.expr(f"INTERVAL {most_seconds} SECONDS"))
    hours = known.withColumn("hour", F.explode(F.array_distinct(F.array(hour, soon))))
    order = Window.partitionBy("vehicle_id", "hour").orderBy("observed_at", "point_id")
    once = hours.withColumn("repeated", F.lag(time).over(order) == time).where(~F.coalesce("repeated", F.lit(False)))
    seconds = (time - F.col("before.observed_at")).cast("interval second").cast("decimal(18,6)").cast("double")
    readings = (
        once.withColumn("before", F.lag(F.struct("observed_at", "speed_kmh")).over(order))
        .where(F.col("hour") == hour)
        .withColumn("seconds", seconds)
        .select(
            "vehicle_id",
            "latitude",
            "longitude",
            F.coalesce((F.col("seconds") <= most_seconds) & ((F.col("before.speed_kmh") - speed) / F.col("seconds") >= least_drop), F.lit(False)).alias("hard"),
        )
    )
    near = proximity.nearest_site(readings, sites, max_sq_distance).where(F.col("street0").isNotNull())
    # By vehicle first, so that a busy site's readings are added up where they are.
    vehicles = near.groupBy("street0", "street1", "incidents", "vehicle_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("hard").alias("hard_brakings")
    )
    return (
        vehicles.groupBy("street0", "street1", "incidents")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("hard_brakings").alias("hard_brakings"),
            F.count_if(F.col("hard_brakings") > 0).alias("vehicles"),
        )
        .select("street0", "street1", "readings", "hard_brakings", "vehicles", "incidents")
        .orderBy(F.desc("hard_brakings"), "street0", text.site_street1(F.col("street1")))
    )
