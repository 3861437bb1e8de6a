"""What happened when: current collisions by place and time, against earlier ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import geo, text
from crashlens.operators import cleaning, feed
from crashlens.operators.proximity import ALERT_SQ_DISTANCE
from crashlens.operators.sites import SITE_KEY
from crashlens.session import materialize

_CLOCK = r"^([0-9]{1,2}):([0-5][0-9])(:[0-5][0-9])?$"
REACHES_PER_CELL = 3


def current_incidents(records: DataFrame) -> DataFrame:
    """Each collision's current record, cleaned, with its ``crash_day``, ``time_text`` and ``ingested_at``; invalid ones are left out."""
    # Revisions are compared column by column.  These two come last and aren't used, so they can't change what is.
    current = feed.latest_revisions(records.drop("factor_text_2", "vehicle_type_1"))
    clean = cleaning.clean_collisions(current, keep=("collision_id", "crash_date", "time_text", "ingested_at"))
    return clean.withColumn("crash_day", feed.crash_day(F.col("crash_date")))


def _dated(records: DataFrame) -> DataFrame:
    """Current incidents whose day is known and not after the record's arrival."""
    return current_incidents(records).where(F.col("crash_day") <= F.to_date("ingested_at"))


def _meeting_places(timed: DataFrame, minutes: int, max_sq_distance: float) -> tuple[DataFrame, DataFrame]:
    """Collisions as followers and as those before them, both with the cells ``cy, cx, span`` where they meet.

    A follower is in the one row of cells that it lies in and all columns in its reach,
    an earlier one in the one column that it lies in and all rows in its reach.  So each
    pair meets once, and as cells are wider than a reach, most collisions are in few of them.
    """
    reach = geo.cell_width(max_sq_distance)
    cell = lambda coordinate: geo.grid_cell(coordinate, REACHES_PER_CELL * reach)
    cells_in_reach = lambda name: F.explode(F.sequence(cell(F.col(name) - reach), cell(F.col(name) + reach)))
    span = lambda minute: F.floor(minute / minutes)
    later = timed.select("*", cell(F.col("latitude")).alias("cy"), cells_in_reach("longitude").alias("cx"))
    later = later.withColumn("span", F.explode(F.sequence(span(F.col("minute") - minutes), span(F.col("minute") - 1))))
    earlier = timed.select(
        F.col("collision_id").alias("primary_id"),
        F.col("latitude").alias("y"),
        F.col("longitude").alias("x"),
        F.col("minute").alias("before"),
        cells_in_reach("latitude").alias("cy"),
        cell(F.col("longitude")).alias("cx"),
        span(F.col("minute")).alias("span"),
    )
    return later, earlier


def secondary_collisions(records: DataFrame, minutes: int = 60, max_sq_distance: float = ALERT_SQ_DISTANCE) -> DataFrame:
    """Collisions that another one preceded by 1 to ``minutes`` minutes close by, with the latest of these.

    Ties go to the nearest, then to the smaller id.  Both sides meet in cells of place
    and time, so a busy crossing is spread over all its hours.
    """
    clock = F.btrim("time_text", F.lit(text.ASCII_SPACES))
    part = lambda i: F.regexp_extract(clock, _CLOCK, i).cast("int")
    timed = current_incidents(records).where(clock.rlike(_CLOCK) & F.col("crash_day").isNotNull())
    minute = F.unix_date("crash_day") * 1440 + part(1) * 60 + part(2)
    timed = materialize(timed.select("collision_id", "latitude", "longitude", minute.alias("minute")), "timed_collisions")
    later, earlier = _meeting_places(timed, minutes, max_sq_distance)
    after = F.col("minute") - F.col("before")
    sq_distance = geo.squared_distance(F.col("latitude"), F.col("longitude"), F.col("y"), F.col("x"))
    pairs = later.join(earlier, ["cy", "cx", "span"]).where(after.between(1, minutes) & (sq_distance < max_sq_distance))
    primary = F.struct(after.alias("minutes_after"), sq_distance.alias("sq_distance"), "primary_id")
    found = pairs.groupBy("collision_id", "minute").agg(F.min(primary).alias("first"))
    crash_at = F.lit(dt.date(1970, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(mins="minute")
    return found.select(
        "collision_id", "first.primary_id", crash_at.alias("crash_at"), F.col("first.minutes_after").cast("int").alias("minutes_after"), "first.sq_distance"
    )


def _score(found: Column, expected: Column, spread: Column) -> Column:
    """How far a count is from what was expected, in standard deviations; null without any spread."""
    return F.when(spread > 0, (found - expected) / F.sqrt(spread))


def borough_day_anomalies(records: DataFrame, weeks: int = 8) -> DataFrame:
    """Each borough's incidents per day, against the mean of the same weekday in the ``weeks`` weeks before.

    The calendar has no gaps: days without incidents count as zero and have rows too.
    The first ``weeks`` weeks have nothing to be compared with and are left out.
    """
    counts = _dated(records).groupBy("crash_day", F.upper("borough").alias("borough")).agg(F.count(F.lit(1)).alias("incidents"))
    counts = materialize(counts, "borough_days")
    first, last = counts.agg(F.min("crash_day"), F.max("crash_day")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    calendar = counts.select("borough").distinct().select("borough", days.alias("crash_day"))
    filled = calendar.join(counts, ["borough", "crash_day"], "left").fillna(0, ["incidents"])
    borough = Window.partitionBy("borough").orderBy("crash_day")
    expected = sum(F.lag("incidents", 7 * week).over(borough) for week in range(1, weeks + 1)) / weeks
    compared = filled.withColumn("expected", expected).where("expected IS NOT NULL")
    score = _score(F.col("incidents"), F.col("expected"), F.col("expected"))
    return compared.select("crash_day", "borough", "incidents", "expected", score.alias("score")).orderBy("crash_day", "borough")


def emerging_sites(records: DataFrame, days: int = 365) -> DataFrame:
    """Sites by how much more their incidents grew than the whole city's, from one period of ``days`` days to the next.

    Of a site's incidents in both periods, as large a share is expected in the recent
    one as in the city; the score says by how many standard deviations it is exceeded.
    """
    per_day = _dated(records).groupBy("crash_day", *SITE_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_day = materialize(per_day, "site_days")
    last = F.lit(per_day.agg(F.max("crash_day")).first()[0]).cast("date")
    age = F.datediff(last, F.col("crash_day"))
    in_period = lambda i: F.coalesce(F.sum(F.when((age >= i * days) & (age < (i + 1) * days), F.col("n"))), F.lit(0))
    counts = per_day.groupBy(*SITE_KEY).agg(in_period(0).alias("recent"), in_period(1).alias("before")).where("recent + before > 0")
    recent, total = counts.agg(F.sum("recent"), F.sum(F.col("recent") + F.col("before"))).first()
    share = F.lit((recent or 0) / (total or 1))
    n = F.col("recent") + F.col("before")
    score = _score(F.col("recent"), n * share, n * share * (1 - share))
    return counts.withColumn("score", score).orderBy(F.desc_nulls_last("score"), *SITE_KEY)


def late_report_estimate(records: DataFrame, last_month: dt.date | None = None) -> DataFrame:
    """Collisions per crash month: reported by the end of ``last_month``, expected in the end, and arrived so far.

    How much a month's count still grows is learned from earlier months: for each
    delay, the factor by which counts grew from the month before to that delay.
    ``last_month`` is the latest crash month if not given.  Each collision counts from
    its first arrival; records with an unknown day or one after their arrival don't count.
    """
    dated = records.select("collision_id", "ingested_at", feed.crash_day(F.col("crash_date")).alias("day")).where(F.col("day") <= F.to_date("ingested_at"))
    first = dated.groupBy("collision_id").agg(F.min(F.struct("ingested_at", "day")).alias("first"))
    number = lambda day: F.year(day) * 12 + F.month(day) - 1
    month = number(F.col("first.day"))
    # From here on there is a row for each month and delay, however many collisions there are.
    arrivals = materialize(
        first.groupBy(month.alias("month"), (number(F.col("first.ingested_at")) - month).alias("delay")).agg(F.count(F.lit(1)).alias("n")), "report_delays"
    )
    months = arrivals.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    last = months.last if last_month is None else last_month.year * 12 + last_month.month - 1
    known = arrivals.where(F.col("month") <= last)
    longest = max(last - (months.first if months.first is not None else last or 0), 0) if last is not None else 0

    age = F.lit(last) - F.col("month")  # the longest delay that the month could show by now
    counted = known.where(F.col("delay") <= age).withColumn("by", F.explode(F.sequence("delay", age)))
    # A collision with a delay counts at all later ones; a count also is the one before for the next delay.
    sums = counted.select("n", F.col("by").alias("k"), F.lit(1).alias("now")).unionByName(
        counted.where(F.col("by") < age).select("n", (F.col("by") + 1).alias("k"), F.lit(0).alias("now"))
    )
    totals = sums.groupBy("k").agg(F.sum(F.when(F.col("now") == 1, F.col("n"))).alias("after"), F.sum(F.when(F.col("now") == 0, F.col("n"))).alias("before"))
    growth = {r.k: r.after / r.before for r in totals.where("k > 0 AND before > 0").collect()}  # one number for each month of delay
    factors = [1.0]  # by how many delays are still to come
    for k in range(longest, 0, -1):
        factors.append(factors[-1] * growth.get(k, 1.0))
    to_come = F.element_at(F.array(*map(F.lit, factors)), (F.lit(longest + 1) - age).cast("int"))
    per_month = known.groupBy("month").agg(
        F.sum(F.when(F.col("delay") <= age, F.col("n")).otherwise(0)).alias("reported"), F.sum("n").alias("arrived")
    )
    day = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return per_month.select(day.alias("crash_month"), "reported", (F.col("reported") * to_come).alias("estimate"), "arrived")


PATTERN_ATTRIBUTES = ["hour", "weekday", "borough", "factor", "vehicle"]


def casualty_patterns(records: DataFrame, least_incidents: int = 30) -> DataFrame:
    """Circumstances that together make a casualty likelier than with any one of them left open; the surest first.

    A pattern sets at least two of hour, weekday, borough, factor and vehicle type, the
    others are null.  ``part_share`` is the greatest share of incidents with a casualty
    among the patterns with one attribute fewer, and ``score`` how many standard
    deviations the pattern's casualties lie above what that share would give.
    """
    clean = cleaning.clean_collisions(feed.latest_revisions(records), keep=("crash_date", "vehicle_type_1"))
    day = feed.crash_day(F.col("crash_date"))
    incidents = clean.where(day.isNotNull()).select(
        "hour",
        (F.weekday(day) + 1).alias("weekday"),
        F.upper("borough").alias("borough"),
        "factor",
        F.upper(text.squeeze_spaces(F.col("vehicle_type_1"))).alias("vehicle"),
        (F.col("total") > 0).cast("long").alias("hurt"),
    )
    # Equal incidents are added up before each is counted in its 32 patterns.
    combined = incidents.groupBy(*PATTERN_ATTRIBUTES).agg(F.count(F.lit(1)).alias("incidents"), F.sum("hurt").alias("hurt"))
    patterns = combined.cube(*PATTERN_ATTRIBUTES).agg(F.sum("incidents").alias("incidents"), F.sum("hurt").alias("hurt"))
    patterns = patterns.where(F.col("incidents") >= least_incidents).withColumn("share", F.col("hurt") / F.col("incidents"))
    patterns = materialize(patterns, "casualty_patterns")

    attributes_set = sum(F.col(a).isNotNull().cast("int") for a in PATTERN_ATTRIBUTES)
    whole = patterns.where(attributes_set >= 2)
    opened = F.array(*[F.when(F.col(a).isNotNull(), F.lit(a)) for a in PATTERN_ATTRIBUTES])
    parts = whole.withColumn("opened", F.explode(F.array_compact(opened))).select(
        F.struct(*PATTERN_ATTRIBUTES, "incidents", "hurt", "share").alias("whole"),
        *[F.when(F.col("opened") != a, F.col(a)).alias(f"part_{a}") for a in PATTERN_ATTRIBUTES],
    )
    same = [F.col(f"part_{a}").eqNullSafe(F.col(a)) for a in PATTERN_ATTRIBUTES]
    best = parts.join(patterns, same).groupBy("whole").agg(F.max("share").alias("part_share"))
    expected = F.col("incidents") * F.col("part_share")
    found = best.select("whole.*", "part_share").where(F.col("share") > F.col("part_share"))
    return found.select(
        *PATTERN_ATTRIBUTES, "incidents", "hurt", "share", "part_share", ((F.col("hurt") - expected) / F.sqrt(expected * (1 - F.col("part_share")))).alias("score")
    ).orderBy(F.desc("score"))
