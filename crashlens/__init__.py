"""crashlens: road-collision analytics as composable Spark DataFrame functions.

The library cleans a raw collision feed into a typed incident table, reports
casualties by borough, hour, cause and site, ranks and drills into hotspots,
exports chart series and GeoJSON map markers, and matches large tables of
positions against the site report to raise proximity alerts.

Layout:

* ``functions`` - Column expressions (text cleaning, measures, geometry, labels).
* ``sources``   - readers and writers for the tables and report files.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - jobs over a folder of tables: one function per named query,
  taking ``(spark, tables_dir)``, plus the command-line batch jobs.
* ``streaming`` - Structured Streaming versions of the ingest, dedupe,
  running-count and alert jobs.
"""

__version__ = "0.1.0"
