"""Filling in where a collision happened from other records of the same place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import schemas
from crashlens.functions import geo, text
from crashlens.operators import cleaning
from crashlens.operators.proximity import ALERT_SQ_DISTANCE


def repaired_incidents(records: DataFrame, max_sq_distance: float = ALERT_SQ_DISTANCE) -> DataFrame:
    """Records that cleaning rejects only for a missing borough or position, repaired where one place fits.

    A place is a site in a borough, known from valid records, with their mean position.
    It fits a record with the same streets, the same borough if the record has one, and a
    position in range if that is valid.  If several places fit, or none, nothing is
    filled in and the record is left out.  Records that name only one street name no place.
    """
    named = records.where(text.is_blank(F.col("on_street")) == text.is_blank(F.col("cross_street")))
    rows = cleaning.annotate_records(named)
    places = (
        rows.where("reason IS NULL")
        .groupBy("_street0", "_street1", F.upper("_borough").alias("borough"))
        .agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
        .groupBy("_street0", "_street1")
        .agg(F.collect_list(F.struct("borough", "latitude", "longitude")).alias("places"))  # one for each borough
    )
    no_borough = F.col("_borough") == ""
    located = cleaning.valid_position()
    faulty = rows.where(F.col("_hour").isNotNull() & F.col("_total").isNotNull() & (F.col("_street0") != "") & (no_borough | ~located))

    def fits(place: F.Column) -> F.Column:
        near = geo.squared_distance(F.col("latitude"), F.col("longitude"), place["latitude"], place["longitude"]) < max_sq_distance
        return (no_borough | (F.upper("_borough") == place["borough"])) & (~located | near)

    found = faulty.join(places, ["_street0", "_street1"]).withColumn("places", F.filter("places", fits)).where(F.size("places") == 1)
    place = F.col("places")[0]
    filled = {
        "borough": F.when(no_borough, place["borough"]).otherwise(F.col("_borough")),
        "latitude": F.when(located, F.col("latitude")).otherwise(place["latitude"]),
        "longitude": F.when(located, F.col("longitude")).otherwise(place["longitude"]),
        "collision_id": F.col("collision_id"),
    }
    return found.select(*[filled.get(name, F.col(f"_{name}")).alias(name) for name in schemas.CLEANED_COLUMNS])
