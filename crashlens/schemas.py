"""Declared schemas and column lists of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw collision feed, one row per delivered record.
COLLISIONS = T.StructType(
    [
        T.StructField("collision_id", T.LongType()),
        T.StructField("crash_date", T.StringType()),
        T.StructField("time_text", T.StringType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("on_street", T.StringType()),
        T.StructField("cross_street", T.StringType()),
        T.StructField("off_street", T.StringType()),
        T.StructField("persons_injured", T.IntegerType()),
        T.StructField("persons_killed", T.IntegerType()),
        T.StructField("pedestrians_injured", T.IntegerType()),
        T.StructField("pedestrians_killed", T.IntegerType()),
        T.StructField("cyclist_injured", T.IntegerType()),
        T.StructField("cyclist_killed", T.IntegerType()),
        T.StructField("motorist_injured", T.IntegerType()),
        T.StructField("motorist_killed", T.IntegerType()),
        T.StructField("factor_text", T.StringType()),
        T.StructField("factor_text_2", T.StringType()),
        T.StructField("vehicle_type_1", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)
COLLISION_COLUMNS = [f.name for f in COLLISIONS.fields]

# The six casualty counters of a raw record.
COUNTER_COLUMNS = [
    "pedestrians_injured",
    "pedestrians_killed",
    "cyclist_injured",
    "cyclist_killed",
    "motorist_injured",
    "motorist_killed",
]

# Cleaned incident table: one row per valid collision.
INCIDENTS = T.StructType(
    [
        T.StructField("hour", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("street0", T.StringType()),
        T.StructField("street1", T.StringType()),
        T.StructField("total", T.IntegerType()),
        T.StructField("pedestrians", T.IntegerType()),
        T.StructField("cyclists", T.IntegerType()),
        T.StructField("motorists", T.IntegerType()),
        T.StructField("factor", T.StringType()),
    ]
)
INCIDENT_COLUMNS = [f.name for f in INCIDENTS.fields]

# The cleaning job keeps the record key in front of the incident columns.
CLEANED = T.StructType([T.StructField("collision_id", T.LongType())] + INCIDENTS.fields)
CLEANED_COLUMNS = [f.name for f in CLEANED.fields]

PROBES = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

# Readings of moving vehicles, a few seconds apart.
TRACKS = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("vehicle_id", T.LongType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("heading", T.DoubleType()),
        T.StructField("speed_kmh", T.DoubleType()),
    ]
)

# The site report: one row per (street0, street1) site.
SITES = T.StructType(
    [
        T.StructField("street0", T.StringType()),
        T.StructField("street1", T.StringType()),
        T.StructField("casualties", T.LongType()),
        T.StructField("incidents", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("casualties_per_incident", T.DoubleType()),
    ]
)
SITE_COLUMNS = [f.name for f in SITES.fields]

# Types of the report columns that aren't text.
REPORT_TYPES = {
    "hour": "int",
    "casualties": "bigint",
    "incidents": "bigint",
    "vulnerable_casualties": "bigint",
    "latitude": "double",
    "longitude": "double",
    "casualties_per_incident": "double",
    "vulnerable_share": "double",
}

TABLES = {
    "collisions": COLLISIONS,
    "incidents": INCIDENTS,
    "probes": PROBES,
    "tracks": TRACKS,
    "site_stats": SITES,
}

# Header names of the city's public collision export, mapped to our columns.
EXPORT_HEADERS = {
    "COLLISION_ID": "collision_id",
    "CRASH DATE": "crash_date",
    "DATE": "crash_date",
    "CRASH TIME": "time_text",
    "TIME": "time_text",
    "BOROUGH": "borough",
    "ZIP CODE": "zip_code",
    "LATITUDE": "latitude",
    "LONGITUDE": "longitude",
    "ON STREET NAME": "on_street",
    "CROSS STREET NAME": "cross_street",
    "OFF STREET NAME": "off_street",
    "NUMBER OF PERSONS INJURED": "persons_injured",
    "NUMBER OF PERSONS KILLED": "persons_killed",
    "NUMBER OF PEDESTRIANS INJURED": "pedestrians_injured",
    "NUMBER OF PEDESTRIANS KILLED": "pedestrians_killed",
    "NUMBER OF CYCLIST INJURED": "cyclist_injured",
    "NUMBER OF CYCLIST KILLED": "cyclist_killed",
    "NUMBER OF MOTORIST INJURED": "motorist_injured",
    "NUMBER OF MOTORIST KILLED": "motorist_killed",
    "CONTRIBUTING FACTOR VEHICLE 1": "factor_text",
    "CONTRIBUTING FACTOR VEHICLE 2": "factor_text_2",
    "VEHICLE TYPE CODE 1": "vehicle_type_1",
}
