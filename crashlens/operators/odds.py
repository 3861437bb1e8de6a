"""How likely incidents of one factor are to hurt someone, compared with all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.session import materialize


def _cross_products(n: Column, hurt: Column, all_n: Column, all_hurt: Column) -> tuple[Column, Column]:
    """Evidence that a factor hurts more often than the rest of its group, and that it does so less often."""
    unhurt, others_hurt = n - hurt, all_hurt - hurt
    others_unhurt = all_n - n - others_hurt
    product = lambda x, y: x.cast("double") * y / all_n
    return product(hurt, others_unhurt), product(unhurt, others_hurt)


def _ratio(more: Column, less: Column) -> Column:
    return F.when(less > 0, more / less)


def factor_odds(incidents: DataFrame) -> DataFrame:
    """Per factor, the odds that its incidents hurt someone over the odds of all other incidents.

    ``crude_odds`` compares them all at once.  ``adjusted_odds`` compares incidents of the
    same hour and borough only and pools the results (Mantel-Haenszel), so a factor that is
    common at dangerous hours isn't blamed for these.  Either is null where nothing speaks
    for the others, as for a factor that all incidents have.  Highest adjusted odds first.
    """
    hurt = F.count_if(F.coalesce(F.col("total") > 0, F.lit(False)))
    counts = incidents.groupBy("hour", F.upper("borough").alias("borough"), "factor").agg(F.count(F.lit(1)).alias("n"), hurt.alias("hurt"))
    counts = materialize(counts, "factor_counts")
    all_n, all_hurt = (F.lit(value or 0) for value in counts.agg(F.sum("n"), F.sum("hurt")).first())
    group = Window.partitionBy("hour", "borough")
    more, less = _cross_products(F.col("n"), F.col("hurt"), F.sum("n").over(group), F.sum("hurt").over(group))
    pooled = counts.select("factor", "n", "hurt", more.alias("more"), less.alias("less")).groupBy("factor").agg(
        F.sum("n").alias("incidents"), F.sum("hurt").alias("hurt"), _ratio(F.sum("more"), F.sum("less")).alias("adjusted_odds")
    )
    crude = _ratio(*_cross_products(F.col("incidents"), F.col("hurt"), all_n, all_hurt))
    return pooled.withColumn("crude_odds", crude).orderBy(F.desc_nulls_last("adjusted_odds"), "factor")
