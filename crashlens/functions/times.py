"""Time helpers for wall-clock (zone-less) timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(ts: Column) -> Column:
    """The wall-clock hour a zone-less timestamp falls in, still zone-less.

    Built from the timestamp's own fields, so no session time zone is involved.
    """
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0).cast("decimal(8,6)")
    )
