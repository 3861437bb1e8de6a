"""Which sites to watch, so that together they cover the most casualties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import geo
from crashlens.operators.sites import SITE_KEY
from crashlens.session import materialize

PATROL_SQ_DISTANCE = 2e-5  # square degrees: about 500 metres from north to south


def _covered_by_each(sites: DataFrame, max_sq_distance: float) -> DataFrame:
    """For every ``site`` the position and casualties of each site it covers, itself included."""
    width = geo.cell_width(max_sq_distance)
    cells = {"cy": geo.grid_cell(F.col("latitude"), width), "cx": geo.grid_cell(F.col("longitude"), width)}
    placed = sites.where(geo.usable_position(F.col("latitude"), F.col("longitude"))).withColumns(cells)
    covered = placed.select("cy", "cx", F.col("latitude").alias("y"), F.col("longitude").alias("x"), "casualties")
    step = F.explode(F.sequence(F.lit(-1), F.lit(1)))
    watching = placed.select(F.struct(*SITE_KEY, "latitude", "longitude").alias("site"), "cy", "cx", step.alias("dy")).select("*", step.alias("dx"))
    watching = watching.select("site", (F.col("cy") + F.col("dy")).alias("cy"), (F.col("cx") + F.col("dx")).alias("cx"))
    sq_distance = geo.squared_distance(F.col("site.latitude"), F.col("site.longitude"), F.col("y"), F.col("x"))
    return watching.join(covered, ["cy", "cx"]).where(sq_distance < max_sq_distance).select("site", "y", "x", "casualties")


def patrol_sites(sites: DataFrame, n: int = 20, max_sq_distance: float = PATROL_SQ_DISTANCE) -> DataFrame:
    """Up to ``n`` sites, each covering the most casualties that the ones before it leave uncovered.

    A site covers all sites closer than ``max_sq_distance``; ties go to the smaller site
    key.  Sites without a position cover nothing and are never covered, but their
    casualties count in the whole that ``covered_share`` refers to.

    Which site covers which is worked out once.  Each turn adds up what is still
    uncovered, and only the winner comes back: a covered site is known by its distance
    from the winners so far, at most ``n`` positions.
    """
    sites = materialize(sites.select(*SITE_KEY, "casualties", "latitude", "longitude"), "patrol_candidates")
    reach = materialize(_covered_by_each(sites, max_sq_distance), "patrol_reach")
    total = sites.agg(F.sum("casualties")).first()[0]
    chosen, covered = [], 0
    while len(chosen) < n:
        open_sites = reach
        if chosen:
            winners = F.array(*[F.struct(F.lit(site.latitude).alias("y"), F.lit(site.longitude).alias("x")) for site, *_ in chosen])
            near = lambda winner: geo.squared_distance(winner["y"], winner["x"], F.col("y"), F.col("x")) < max_sq_distance
            open_sites = reach.where(~F.exists(winners, near))
        gains = open_sites.groupBy("site").agg(F.count(F.lit(1)).alias("new_sites"), F.sum("casualties").alias("new_casualties"))
        best = gains.where("new_casualties > 0").orderBy(F.desc("new_casualties"), "site.street0", "site.street1").first()
        if best is None:
            break
        covered += best.new_casualties
        chosen.append((best.site, best.new_sites, best.new_casualties, covered / total))
    rows = [(rank, site.street0, site.street1, *gain) for rank, (site, *gain) in enumerate(chosen, 1)]
    schema = "rank int, street0 string, street1 string, new_sites long, new_casualties long, covered_share double"
    return sites.sparkSession.createDataFrame(rows, schema)
