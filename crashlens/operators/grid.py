"""Casualties on a grid: where they cluster more than chance explains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import materialize


def casualty_hotspots(incidents: DataFrame, cells_per_degree: int = 500) -> DataFrame:
    """Incidents and casualties per grid cell, with the Getis-Ord Gi* score of its neighbourhood.

    Only cells with incidents exist.  The score compares the casualties in a cell and
    those around it with what as many cells have on average, in standard deviations; it
    is null where there is nothing to compare, such as when all cells are alike.
    """
    cell = lambda name: F.floor(F.col(name) * cells_per_degree).cast("long")
    cells = incidents.groupBy(cell("latitude").alias("cell_y"), cell("longitude").alias("cell_x")).agg(
        F.count(F.lit(1)).alias("incidents"), F.sum("total").cast("long").alias("casualties")
    )
    cells = materialize(cells, "casualty_cells")
    x = F.col("casualties").cast("decimal(38,0)")
    n, total, squares = (int(value or 0) for value in cells.agg(F.count(F.lit(1)), F.sum(x), F.sum(x * x)).first())
    deviation = (n * squares - total**2) ** 0.5 / max(n, 1)
    step = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    spread = cells.select("cell_x", "casualties", F.col("cell_y"), step.alias("dy")).select("*", step.alias("dx"))
    around = spread.groupBy((F.col("cell_y") + F.col("dy")).alias("cell_y"), (F.col("cell_x") + F.col("dx")).alias("cell_x")).agg(
        F.count(F.lit(1)).alias("w"), F.sum("casualties").alias("s")
    )
    w = F.col("w")
    chance = F.lit(deviation) * F.sqrt((F.lit(n) * w - w * w) / F.lit(max(n - 1, 1)))
    score = F.when((w < n) & F.lit(deviation > 0), (F.col("s") - F.lit(total / max(n, 1)) * w) / chance)
    return cells.join(around, ["cell_y", "cell_x"]).select(
        "cell_y", "cell_x", "incidents", "casualties", score.alias("gi_score")
    ).orderBy(F.desc_nulls_last("gi_score"), "cell_y", "cell_x")
