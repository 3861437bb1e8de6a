"""Command line: ``python -m crashlens <job> ...`` (or through spark-submit).

Jobs:
  etl RAW OUT [--raw-format csv|parquet] [--format csv|parquet] [--profile DIR]
  reports CLEANED OUT [--format csv|parquet]
  alerts PROBES SITES OUT [--sites-format csv|parquet]   (probes and output are parquet)
  map SITES OUT [--sites-format csv|parquet] [--top N]   (GeoJSON of the busiest sites)
  analyze RAW PROBES OUT [--raw-format csv|parquet] [--incidents DIR | --reports DIR]   (all of the above;
      with folders saved by an earlier run, RAW isn't read)

Spark's web UI is off unless ``--ui`` is given before the job name.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from crashlens.operators import exports, proximity, sites
from crashlens.plans import analysis, jobs
from crashlens.sources import files


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job in a session of its own."""
    parser = argparse.ArgumentParser(prog="crashlens")
    sub = parser.add_subparsers(dest="job", required=True)
    etl = sub.add_parser("etl", help="clean raw collision records into the incident table")
    etl.add_argument("raw")
    etl.add_argument("out")
    etl.add_argument("--raw-format", default="csv", choices=["csv", "parquet"])
    etl.add_argument("--format", default="csv", choices=["csv", "parquet"])
    etl.add_argument("--profile")
    rep = sub.add_parser("reports", help="write the eleven standard reports")
    rep.add_argument("cleaned")
    rep.add_argument("out")
    rep.add_argument("--format", default="csv", choices=["csv", "parquet"])
    alr = sub.add_parser("alerts", help="alert every probe against a site report")
    alr.add_argument("probes")
    alr.add_argument("sites")
    alr.add_argument("out")
    alr.add_argument("--sites-format", default="csv", choices=["csv", "parquet"])
    mapped = sub.add_parser("map", help="write a saved site report's busiest sites as GeoJSON")
    mapped.add_argument("sites")
    mapped.add_argument("out")
    mapped.add_argument("--sites-format", default="csv", choices=["csv", "parquet"])
    mapped.add_argument("--top", type=int, default=50)
    ana = sub.add_parser("analyze", help="incident table, reports, chart, map and alerts from one raw feed")
    ana.add_argument("raw")
    ana.add_argument("probes")
    ana.add_argument("out")
    ana.add_argument("--raw-format", default="csv", choices=["csv", "parquet"])
    saved = ana.add_mutually_exclusive_group()
    saved.add_argument("--incidents", help="start from this saved incident table")
    saved.add_argument("--reports", help="start from these saved reports")
    parser.add_argument("--ui", action="store_true", help="keep Spark's web UI on (off by default)")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"crashlens-{args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    if args.job == "etl":
        result = jobs.run_collision_etl(spark, args.raw, args.out, args.raw_format, args.format, args.profile)
        result.row_count.show()
        result.numeric_profile.show()
        result.string_profile.show()
    elif args.job == "reports":
        incidents = files.read_incidents(spark, args.cleaned, args.format)
        jobs.run_incident_reports(spark, incidents, args.out).show()
    elif args.job == "alerts":
        probes = spark.read.parquet(args.probes)
        site_report = files.read_site_report(spark, args.sites, args.sites_format)
        proximity.alert_payloads(proximity.proximity_alerts(probes, site_report)).write.parquet(args.out)
    elif args.job == "map":
        site_report = files.read_site_report(spark, args.sites, args.sites_format)
        files.write_geojson(exports.feature_collection(site_report, sites.by_incidents(), args.top), args.out)
    elif args.job == "analyze":
        analysis.run_analysis(spark, args.raw, args.probes, args.out, args.raw_format, args.incidents, args.reports).show()


if __name__ == "__main__":
    main()
