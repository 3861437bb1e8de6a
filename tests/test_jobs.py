"""Jobs that follow one another: reruns, models after cleaning, and the command line from raw feed to map."""

import json

import pytest
from pyspark.sql import functions as F

from crashlens import __main__ as command_line
from crashlens.operators import graph, risk, sites
from crashlens.plans import alerts, analysis, analytics, jobs
from crashlens.sources import snapshots
from crashlens.sources.tables import read_table
from tests.conftest import data_dir, spark_rows
from tests.rows import probes, records


def test_risk_model_works_after_the_cleaning_job(spark):
    jobs.collision_etl(spark, data_dir("sf0.001")).count()
    incidents = read_table(spark, data_dir("sf0.001"), "incidents")
    fitted = risk.train_risk_model(incidents)
    assert 0 <= fitted.held_out_auc <= 1
    scored = risk.score_incidents(fitted.model, incidents)
    assert scored.count() == incidents.count()
    assert scored.where("risk < 0 or risk > 1").isEmpty()


def test_merging_a_batch_again_changes_nothing(spark, scratch_dir):
    once = spark_rows(analytics.site_report_upsert(spark, data_dir("sf0.001"), f"{scratch_dir}/report"))
    assert spark_rows(analytics.site_report_upsert(spark, data_dir("sf0.001"), f"{scratch_dir}/report")) == once


def test_partitioned_upsert_writes_one_file_for_each_range(spark, scratch_dir):
    rows = spark.range(1000).repartition(8)
    snapshots.upsert_partitioned(spark, f"{scratch_dir}/t", rows, lambda old, new: old.unionByName(new).distinct(), F.col("id") % 5)
    assert len(snapshots.read_partitioned(spark, f"{scratch_dir}/t", rows.schema).inputFiles()) == 5


def test_site_report_comes_back_in_order(spark, scratch_dir):
    rows = alerts.site_report_from_raw(spark, data_dir("sf0.01"), f"{scratch_dir}/report").collect()
    ratios = [r.casualties_per_incident for r in rows]
    assert ratios == sorted(ratios, reverse=True)


def test_analysis_starts_from_any_saved_step(spark, scratch_dir):
    raw = records(
        spark,
        {"factor_text": "Glare"},
        {"factor_text": "Glare", "borough": "Queens", "time_text": "10:00"},
        {"motorist_killed": 0, "on_street": None, "cross_street": None, "off_street": "1 ELM STREET"},
        {"borough": None},
    )
    raw.write.parquet(f"{scratch_dir}/raw")
    # At the first site, at the second one (both in one place here), and far away.
    probes(spark, [(40.701, -73.999), (40.7011, -73.999), (0.0, 0.0)]).write.parquet(f"{scratch_dir}/probes")
    run = lambda out, **saved: {
        r.output: (r.row_count, r.incidents)
        for r in analysis.run_analysis(spark, f"{scratch_dir}/raw", f"{scratch_dir}/probes", f"{scratch_dir}/{out}", "parquet", **saved).collect()
    }
    whole = run("first")
    assert whole == {
        "incident_table": (3, 3), "by_borough": (2, 3), "vulnerable_share_by_borough": (2, None), "by_factor": (1, 3),
        "vulnerable_by_factor": (1, 3), "by_hour": (2, 3), "by_hour_and_factor": (2, 3), "glare_by_hour": (2, 3),
        "alcohol_by_hour": (0, 0), "by_site": (2, 3), "busiest_sites": (2, 3), "dangerous_sites": (0, 0),
        "chart": (1, 3), "map": (2, 3), "alerts": (0, 0),
    }
    later = run("second", incidents_path=f"{scratch_dir}/first/incidents")
    assert later == {name: counted for name, counted in whole.items() if name != "incident_table"}
    last = run("third", reports_dir=f"{scratch_dir}/second/reports")
    assert last == {name: whole[name] for name in ("chart", "map", "alerts")}


def test_reports_read_the_incidents_once(spark):
    grouped = jobs._grouped_once(sites.keyed(read_table(spark, data_dir("sf0.001"), "incidents")))
    plan = grouped._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1


def test_components_that_have_not_converged_are_an_error(spark):
    chain = spark.range(64).select(F.col("id").alias("x"), (F.col("id") + 1).alias("y"))
    with pytest.raises(RuntimeError, match="converged"):
        graph.connected_components(chain, max_rounds=1)


def test_command_line_from_raw_feed_to_alerts_and_map(spark, scratch_dir):
    tables = data_dir("sf0.01")
    command_line.main(["etl", f"{tables}/collisions.parquet", f"{scratch_dir}/cleaned", "--raw-format", "parquet"])
    command_line.main(["reports", f"{scratch_dir}/cleaned", f"{scratch_dir}/reports"])
    command_line.main(["alerts", f"{tables}/probes.parquet", f"{scratch_dir}/reports/by_site", f"{scratch_dir}/alerts"])
    command_line.main(["map", f"{scratch_dir}/reports/by_site", f"{scratch_dir}/map", "--top", "5"])
    assert spark.read.parquet(f"{scratch_dir}/alerts").count() == read_table(spark, tables, "probes").count()
    document = json.loads(spark.read.text(f"{scratch_dir}/map").first()[0])
    busiest = sites.by_site(jobs.files.read_incidents(spark, f"{scratch_dir}/cleaned", "csv")).orderBy(*sites.by_incidents()).limit(5)
    assert [f["properties"]["total incidents"] for f in document["features"]] == [r.incidents for r in busiest.collect()]


def test_equal_deliveries_count_once_per_batch_id(spark, scratch_dir):
    tables, table = data_dir("sf0.001"), f"{scratch_dir}/report"
    before, new = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("site_stats", "incidents"))
    incidents_after = lambda batch: analytics.site_report_upsert(spark, tables, table, batch).agg({"incidents": "sum"}).first()[0]
    old = before.agg({"incidents": "sum"}).first()[0]
    assert [incidents_after(batch) - old for batch in ("monday", "monday", "tuesday")] == [new.count(), new.count(), 2 * new.count()]
