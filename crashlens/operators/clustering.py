"""K-means clustering of incident positions, seeded at the busiest sites.

The k centres are a small fixed-size table (k rows).  Each round is one pass
over the cached positions: every partition assigns its points to the nearest
centre and sums them per centre with numpy over Arrow batches
(``mapInPandas``), emitting k partial rows; Spark adds the partials up and
only the k totals reach the driver.  The centres travel with the task as a
few numbers, so no code is regenerated between rounds, and the squared
distances are computed exactly as the built-in expressions would.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators import sites as site_ops

_PARTIALS = "cid int, slat double, slon double, n long, cas long, moved long"


def _round_partials(centres: np.ndarray, previous: np.ndarray | None, ids: np.ndarray):
    """The per-partition step of one round, as a self-contained closure (it is
    shipped to the executors by value and needs only numpy and pandas there)."""
    k = len(ids)

    def assign(lat: np.ndarray, lon: np.ndarray, at: np.ndarray) -> np.ndarray:
        # Nearest centre per point by squared degree distance; ties go to the
        # lower index, i.e. the lower cluster id.
        dlat = lat[:, None] - at[None, :, 0]
        dlon = lon[:, None] - at[None, :, 1]
        return np.argmin(dlat * dlat + dlon * dlon, axis=1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slat, slon = np.zeros(k), np.zeros(k)
        n, cas, moved = np.zeros(k, dtype=np.int64), np.zeros(k, dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            lat = batch["latitude"].to_numpy(dtype=float)
            lon = batch["longitude"].to_numpy(dtype=float)
            near = assign(lat, lon, centres)
            slat += np.bincount(near, weights=lat, minlength=k)
            slon += np.bincount(near, weights=lon, minlength=k)
            n += np.bincount(near, minlength=k)
            cas += np.bincount(near, weights=batch["total"].to_numpy(dtype=float), minlength=k).astype(np.int64)
            if previous is not None:
                changed = near != assign(lat, lon, previous)
                moved += np.bincount(near[changed], minlength=k)
        yield pd.DataFrame({"cid": ids, "slat": slat, "slon": slon, "n": n, "cas": cas, "moved": moved})

    return run


def kmeans_positions(incidents: DataFrame, k: int = 20, max_rounds: int = 100) -> DataFrame:
    """Cluster incident positions around ``k`` centres seeded at the busiest sites.

    Round: assign each point to the nearest centre (ties to the lower id), then
    move each centre to the mean of its points (a centre with no points stays).
    Stops when no assignment changes, or after ``max_rounds``.  Returns
    ``cluster_id, latitude, longitude, incidents, casualties`` per cluster.
    """
    spark = incidents.sparkSession
    seeds = site_ops.top_sites(site_ops.by_site(incidents), site_ops.by_incidents(), k).collect()
    ids = np.arange(1, len(seeds) + 1, dtype=np.int32)
    centres = np.array([[float(r["latitude"]), float(r["longitude"])] for r in seeds]).reshape(-1, 2)
    points = incidents.select("latitude", "longitude", "total")
    # The positions are read up to ``max_rounds`` times; when the input arrives
    # in fewer partitions than the session has cores (a few large files), the
    # cached copy is spread once so every round uses them all.  Inputs already
    # split finer are cached as they are.
    cores = spark.sparkContext.defaultParallelism
    if points.rdd.getNumPartitions() < cores:
        points = points.repartition(cores)
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    previous = None
    counts = np.zeros(len(ids), dtype=np.int64)
    casualties = np.zeros(len(ids), dtype=np.int64)
    try:
        for round_no in range(max_rounds if len(ids) else 0):
            partials = points.mapInPandas(_round_partials(centres, previous, ids), _PARTIALS)
            totals = partials.groupBy("cid").agg(
                F.sum("slat").alias("slat"),
                F.sum("slon").alias("slon"),
                F.sum("n").alias("n"),
                F.sum("cas").alias("cas"),
                F.sum("moved").alias("moved"),
            ).collect()
            by_id = {r["cid"]: r for r in totals}
            previous = centres.copy()
            for i, cid in enumerate(ids):
                row = by_id.get(int(cid))
                counts[i] = row["n"] if row else 0
                casualties[i] = row["cas"] if row else 0
                if row and row["n"]:
                    centres[i] = (row["slat"] / row["n"], row["slon"] / row["n"])
            if round_no > 0 and sum(r["moved"] for r in totals) == 0:
                break
    finally:
        points.unpersist()
    return spark.createDataFrame(
        [
            (int(cid), float(lat), float(lon), int(n), int(c))
            for cid, (lat, lon), n, c in zip(ids, centres, counts, casualties)
        ],
        "cluster_id int, latitude double, longitude double, incidents bigint, casualties bigint",
    )
