"""Cleaning the raw collision feed into the incident table.

All of cleaning is one narrow stage: each record is cleaned and checked on its
own, so the job reads, cleans and writes without a shuffle however large the
feed grows.  The same annotated projection feeds the clean table and the
quarantine of rejected rows, so the two always partition the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.functions import measures, text

# Rejection reasons, in the order the rules are checked.
REJECT_REASONS = ("bad_time", "no_borough", "null_counter", "bad_position", "no_street")


def _valid_coordinate(value: Column, limit: float) -> Column:
    return (
        value.isNotNull()
        & ~F.isnan(value)
        & (value != 0.0)
        & (value >= -limit)
        & (value <= limit)
    )


def valid_position() -> Column:
    """Whether a record's position can be on the map: both coordinates known, not zero and within range."""
    return F.coalesce(_valid_coordinate(F.col("latitude"), 90.0) & _valid_coordinate(F.col("longitude"), 180.0), F.lit(False))


def annotate_records(records: DataFrame) -> DataFrame:
    """Add the cleaned incident columns and ``reason`` (null for a valid row).

    Two projections: the first squeezes each text field once, the second
    derives the site key and measures from those values.  Spark keeps them
    apart rather than inline a costly expression twice, so every regular
    expression runs once per row.
    """
    hour = text.hour_of_day(F.col("time_text"))
    any_counter_null = F.lit(False)
    for name in schemas.COUNTER_COLUMNS:
        any_counter_null = any_counter_null | F.col(name).isNull()
    position_ok = _valid_coordinate(F.col("latitude"), 90.0) & _valid_coordinate(F.col("longitude"), 180.0)
    # The rules only need to know whether cleaned text is empty, which
    # text.is_blank decides without regular expressions; the optimizer moves
    # this predicate down to the scan, so the squeezing below runs on kept rows.
    no_street = (
        text.is_blank(F.col("on_street")) & text.is_blank(F.col("cross_street")) & text.is_blank(F.col("off_street"))
    )
    reason = (
        F.when(hour.isNull(), F.lit("bad_time"))
        .when(text.is_blank(F.col("borough")), F.lit("no_borough"))
        .when(any_counter_null, F.lit("null_counter"))
        .when(~position_ok, F.lit("bad_position"))
        .when(no_street, F.lit("no_street"))
    )
    squeezed = records.select(
        "*",
        hour.alias("_hour"),
        text.squeeze_spaces(F.col("borough")).alias("_borough"),
        text.squeeze_spaces(F.col("on_street")).alias("_on"),
        text.squeeze_spaces(F.col("cross_street")).alias("_cross"),
        text.squeeze_spaces(F.col("off_street")).alias("_off"),
        text.squeeze_spaces(F.col("factor_text")).alias("_factor_text"),
        reason.alias("reason"),
    )
    on, cross, off = F.col("_on"), F.col("_cross"), F.col("_off")
    pedestrians = measures.class_casualties(F.col("pedestrians_injured"), F.col("pedestrians_killed"))
    cyclists = measures.class_casualties(F.col("cyclist_injured"), F.col("cyclist_killed"))
    motorists = measures.class_casualties(F.col("motorist_injured"), F.col("motorist_killed"))
    return squeezed.select(
        *records.columns,
        "_hour",
        "_borough",
        text.primary_street(on, cross, off).alias("_street0"),
        text.secondary_street(on, cross).alias("_street1"),
        measures.total_casualties(pedestrians, cyclists, motorists).alias("_total"),
        pedestrians.alias("_pedestrians"),
        cyclists.alias("_cyclists"),
        motorists.alias("_motorists"),
        text.normalize_factor(F.col("_factor_text")).alias("_factor"),
        "reason",
    )


def _incident_projection(keep: Sequence[str]) -> list[Column]:
    return [F.col(k) for k in keep] + [
        F.col("_hour").alias("hour"),
        F.col("_borough").alias("borough"),
        F.col("latitude"),
        F.col("longitude"),
        F.col("_street0").alias("street0"),
        F.col("_street1").alias("street1"),
        F.col("_total").alias("total"),
        F.col("_pedestrians").alias("pedestrians"),
        F.col("_cyclists").alias("cyclists"),
        F.col("_motorists").alias("motorists"),
        F.col("_factor").alias("factor"),
    ]


def clean_collisions(records: DataFrame, keep: Sequence[str] = ("collision_id",)) -> DataFrame:
    """Valid records as incidents: ``keep`` columns, then the 11 incident columns.

    Repeated records stay repeated: the incident table counts deliveries.
    """
    annotated = annotate_records(records)
    # Implied by a null reason, and simple enough for the parquet reader to
    # skip row groups on.
    required = F.lit(True)
    for name in ["time_text", "latitude", "longitude", *schemas.COUNTER_COLUMNS]:
        required = required & F.col(name).isNotNull()
    return annotated.where(required & F.col("reason").isNull()).select(*_incident_projection(keep))


def rejected_collisions(records: DataFrame, keep: Sequence[str] = ("collision_id", "ingested_at")) -> DataFrame:
    """Rows cleaning drops, with the first rule each fails."""
    annotated = annotate_records(records)
    return annotated.where(F.col("reason").isNotNull()).select(*keep, "reason")


def quarantine_rows(records: DataFrame) -> DataFrame:
    """Rejected raw rows in full, with their reason, for a quarantine folder."""
    annotated = annotate_records(records)
    return annotated.where(F.col("reason").isNotNull()).select(*records.columns, "reason")


def factor_normalization(records: DataFrame) -> DataFrame:
    """Each distinct raw factor text (null included) with its normalised factor and row count.

    The count is a partial-then-final aggregate, so the 40% of rows that say
    ``Unspecified`` are combined map-side before the shuffle.
    """
    counts = records.groupBy("factor_text").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "factor_text",
        text.normalize_factor(text.squeeze_spaces(F.col("factor_text"))).alias("factor"),
        "rows",
    )


def time_text_hours(records: DataFrame) -> DataFrame:
    """Each distinct raw time text (null included) with the hour it yields."""
    counts = records.groupBy("time_text").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("time_text", text.hour_of_day(F.col("time_text")).alias("hour"), "rows")


def street_key_variants(records: DataFrame) -> DataFrame:
    """Per cleaned site key, how many raw (on, cross, off) spellings feed it.

    Two aggregations rather than a distinct count: the first collapses the
    rows of each spelling map-side (the hot crossing is a tenth of all rows),
    the second counts spellings per key.
    """
    annotated = annotate_records(records).where(F.col("reason").isNull())
    spellings = annotated.groupBy(
        F.col("_street0").alias("street0"),
        F.col("_street1").alias("street1"),
        "on_street",
        "cross_street",
        "off_street",
    ).agg(F.count(F.lit(1)).alias("n"))
    return spellings.groupBy("street0", "street1").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows")
    )
