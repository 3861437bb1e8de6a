"""Table profiles: row count, numeric ranges, text lengths and missing values.

Each profile is a single aggregate over the table (one scan, one partial row
per partition) followed by a fixed-size unpivot; nothing is collected per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions import text

NUMERIC_COLUMNS = ["hour", "latitude", "longitude", "total", "pedestrians", "cyclists", "motorists"]
TEXT_COLUMNS = ["borough", "street0", "street1", "factor"]


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows, repeats included, as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def numeric_profile(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Per numeric column: its stored type name, least and greatest value as doubles."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).cast("double").alias(f"min_{c}"), F.max(c).cast("double").alias(f"max_{c}")]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"min_{c}").alias("min_value"),
                F.col(f"max_{c}").alias("max_value"),
            )
            for c in columns
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def string_profile(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Per text column: least and greatest length in characters (null as ``''``)."""
    aggs = []
    for c in columns:
        length = F.length(F.coalesce(F.col(c), F.lit("")))
        aggs += [F.min(length).alias(f"min_{c}"), F.max(length).alias(f"max_{c}")]
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"min_{c}").cast("int").alias("min_length"),
                F.col(f"max_{c}").cast("int").alias("max_length"),
            )
            for c in columns
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: nulls, blank texts (empty or only ASCII whitespace), and NaNs."""
    aggs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n_{field.name}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(c.isNotNull() & text.is_blank(c)).alias(f"b_{field.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"b_{field.name}"))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"x_{field.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"x_{field.name}"))
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n_{f.name}").alias("nulls"),
                F.col(f"b_{f.name}").alias("blanks"),
                F.col(f"x_{f.name}").alias("nans"),
            )
            for f in df.schema.fields
        ]
    )
    return df.agg(*aggs).select(F.inline(rows))


def profile_aggregates(
    df: DataFrame, numeric: Sequence[str] = NUMERIC_COLUMNS, text: Sequence[str] = TEXT_COLUMNS
) -> list:
    """Every figure of the three profiles as aggregate expressions, for one
    aggregate or for an ``Observation`` attached to another action."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in numeric:
        aggs += [F.min(c).cast("double").alias(f"min_{c}"), F.max(c).cast("double").alias(f"max_{c}")]
    for c in text:
        length = F.length(F.coalesce(F.col(c), F.lit("")))
        aggs += [F.min(length).alias(f"minlen_{c}"), F.max(length).alias(f"maxlen_{c}")]
    return aggs


def profile_tables(
    spark, schema, figures, numeric: Sequence[str] = NUMERIC_COLUMNS, text: Sequence[str] = TEXT_COLUMNS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The row count, numeric and text profiles as small tables, from the
    figures of :func:`profile_aggregates` (a row or a dict)."""
    counts = spark.createDataFrame([(figures["rows"],)], "row_count bigint")
    numbers = spark.createDataFrame(
        [(c, schema[c].dataType.simpleString(), figures[f"min_{c}"], figures[f"max_{c}"]) for c in numeric],
        "column_name string, data_type string, min_value double, max_value double",
    )
    lengths = spark.createDataFrame(
        [(c, figures[f"minlen_{c}"], figures[f"maxlen_{c}"]) for c in text],
        "column_name string, min_length int, max_length int",
    )
    return counts, numbers, lengths


def table_profile(
    df: DataFrame, numeric: Sequence[str] = NUMERIC_COLUMNS, text: Sequence[str] = TEXT_COLUMNS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Row count, numeric profile and text profile from a single scan.

    One aggregate computes every figure; its one result row comes to the driver
    and the three small profile tables are built from it.
    """
    row = df.agg(*profile_aggregates(df, numeric, text)).first()
    return profile_tables(df.sparkSession, df.schema, row, numeric, text)
