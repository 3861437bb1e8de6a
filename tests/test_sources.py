"""CSV and text sources and sinks, checked by round trips through fresh folders."""

import csv
import glob
import json
import os

from pyspark.sql import functions as F

from crashlens.operators import cleaning, exports, sites
from crashlens.plans import jobs
from crashlens.sources import files
from crashlens.sources.tables import read_table
from tests.conftest import data_dir, spark_rows
from tests.rows import incident, incidents

# Header names of the city export the raw reader accepts.
EXPORT_HEADER = [
    "CRASH DATE", "TIME", "BOROUGH", "ZIP CODE", "LATITUDE", "LONGITUDE", "ON STREET NAME",
    "CROSS STREET NAME", "OFF STREET NAME", "NUMBER OF PERSONS INJURED", "NUMBER OF PEDESTRIANS INJURED",
    "NUMBER OF PEDESTRIANS KILLED", "NUMBER OF CYCLIST INJURED", "NUMBER OF CYCLIST KILLED",
    "NUMBER OF MOTORIST INJURED", "NUMBER OF MOTORIST KILLED", "CONTRIBUTING FACTOR VEHICLE 1", "UNUSED",
]


def test_raw_csv_with_export_headers(spark, scratch_dir):
    path = os.path.join(scratch_dir, "raw.csv")
    # Two made-up export rows; the second has a bad time and a non-numeric counter.
    with open(path, "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(EXPORT_HEADER)
        w.writerow(["03/19/2022", "9:35", "QUEENS", "11101", "40.7010000", "-73.9990000", "ELM STREET",
                    "OAK AVENUE", "", "4", "1", "0", "0", "0", "2", "1", "Glare", "x"])
        w.writerow(["03/19/2022", "n/a", "QUEENS", "11101", "40.7", "-73.9", "A", "B", "", "0", "zero",
                    "0", "0", "0", "0", "0", "Glare", "x"])
    raw = files.read_raw(spark, path)
    assert raw.columns[:3] == ["collision_id", "crash_date", "time_text"]
    rows = cleaning.clean_collisions(raw, keep=()).collect()
    assert [tuple(r) for r in rows] == [
        (9, "QUEENS", 40.701, -73.999, "OAK AVENUE", "ELM STREET", 4, 1, 0, 3, "glare")
    ]
    reasons = [r.reason for r in cleaning.rejected_collisions(raw, keep=()).collect()]
    assert reasons == ["bad_time"]


def test_empty_street1_survives_csv_round_trip(spark, scratch_dir):
    df = incidents(spark, [incident(street0="1 PIER RD", street1=""), incident()])
    out = os.path.join(scratch_dir, "cleaned")
    files.write_incidents(df, out)
    back = files.read_incidents(spark, out)
    assert spark_rows(back) == spark_rows(df)
    assert {(r.street0, r.incidents) for r in sites.by_site(back).collect()} == {("1 PIER RD", 1), ("OAK AVENUE", 1)}


def test_report_file_is_sorted_with_header(spark, scratch_dir):
    df = read_table(spark, data_dir("sf0.01"), "incidents")
    out = os.path.join(scratch_dir, "by_site")
    files.write_report(sites.by_site(df), out, sites.by_incidents())
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    assert len(parts) == 1
    with open(parts[0]) as f:
        rows = list(csv.reader(f))
    assert rows[0] == ["street0", "street1", "casualties", "incidents", "latitude", "longitude", "casualties_per_incident"]
    counts = [int(r[3]) for r in rows[1:]]
    assert counts == sorted(counts, reverse=True)


def test_geojson_file(spark, scratch_dir):
    df = read_table(spark, data_dir("sf0.01"), "incidents")
    out = os.path.join(scratch_dir, "map")
    files.write_geojson(exports.feature_collection(sites.by_site(df), sites.by_incidents(), 50), out)
    text = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(out, "part-*"))))
    doc = json.loads(text)
    assert doc["type"] == "FeatureCollection" and len(doc["features"]) == 50


def test_cleaning_job_from_csv_and_reports(spark, scratch_dir):
    raw = read_table(spark, data_dir("sf0.001"), "collisions")
    raw_csv = os.path.join(scratch_dir, "raw")
    raw.write.option("header", True).csv(raw_csv)
    result = jobs.run_collision_etl(spark, raw_csv, os.path.join(scratch_dir, "clean"), raw_format="csv",
                                    profile_path=os.path.join(scratch_dir, "profile"))
    expected = cleaning.clean_collisions(raw)
    assert spark_rows(result.incidents) == spark_rows(expected)
    assert result.row_count.first().row_count == expected.count()
    summary = {r.report: (r.row_count, r.casualties) for r in
               jobs.run_incident_reports(spark, files.read_incidents(spark, os.path.join(scratch_dir, "clean")),
                                         os.path.join(scratch_dir, "reports")).collect()}
    total = expected.agg(F.sum("total")).first()[0]
    assert len(summary) == 11
    for name in ("by_borough", "by_factor", "by_hour", "by_hour_and_factor", "by_site"):
        assert summary[name][1] == total
    assert summary["busiest_sites"] == summary["by_site"]
    assert sorted(os.listdir(os.path.join(scratch_dir, "reports"))) == sorted(summary)


def test_command_line_jobs(spark, scratch_dir):
    from crashlens.__main__ import main

    raw = read_table(spark, data_dir("sf0.001"), "collisions")
    raw_csv = os.path.join(scratch_dir, "raw")
    raw.write.option("header", True).csv(raw_csv)
    main(["etl", raw_csv, os.path.join(scratch_dir, "clean"), "--raw-format", "csv"])
    main(["reports", os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "reports")])
    assert len(os.listdir(os.path.join(scratch_dir, "reports"))) == 11
    by_borough = spark.read.option("header", True).csv(os.path.join(scratch_dir, "reports", "by_borough"))
    assert by_borough.count() == cleaning.clean_collisions(raw).select("borough").distinct().count()


def test_observed_profile_equals_profile_of_written_table(spark, scratch_dir):
    from crashlens.operators import profiling

    result = jobs.run_collision_etl(spark, os.path.join(data_dir("odd"), "collisions.parquet"),
                                    os.path.join(scratch_dir, "clean"), raw_format="parquet")
    counts, numbers, lengths = profiling.table_profile(result.incidents)
    assert result.row_count.collect() == counts.collect()
    assert sorted(result.numeric_profile.collect()) == sorted(numbers.collect())
    assert sorted(result.string_profile.collect()) == sorted(lengths.collect())
