"""Small hand-built rows for edge-case tests.  All names, places and counts are
made up for the tests."""

from __future__ import annotations

import datetime as dt

from crashlens import schemas

VALID_RECORD = {
    "collision_id": 1,
    "crash_date": "03/19/2022",
    "time_text": "9:35",
    "borough": "QUEENS",
    "zip_code": "11101",
    "latitude": 40.701,
    "longitude": -73.999,
    "on_street": "ELM STREET",
    "cross_street": "OAK AVENUE",
    "off_street": "",
    "persons_injured": 4,
    "persons_killed": 0,
    "pedestrians_injured": 1,
    "pedestrians_killed": 0,
    "cyclist_injured": 0,
    "cyclist_killed": 0,
    "motorist_injured": 2,
    "motorist_killed": 1,
    "factor_text": "Glare",
    "factor_text_2": None,
    "vehicle_type_1": "SEDAN",
    "source_file": "extract_20220319.csv",
    "ingested_at": dt.datetime(2022, 3, 19, 20, 55, 48),
}


def records(spark, *overrides):
    rows = []
    for i, change in enumerate(overrides):
        row = dict(VALID_RECORD, collision_id=i + 1)
        row.update(change)
        rows.append(tuple(row[c] for c in schemas.COLLISION_COLUMNS))
    return spark.createDataFrame(rows, schemas.COLLISIONS)


def incident(**change):
    row = {
        "hour": 9,
        "borough": "QUEENS",
        "latitude": 40.7,
        "longitude": -73.9,
        "street0": "OAK AVENUE",
        "street1": "ELM STREET",
        "total": 0,
        "pedestrians": 0,
        "cyclists": 0,
        "motorists": 0,
        "factor": "unspecified",
    }
    row.update(change)
    return tuple(row[c] for c in schemas.INCIDENT_COLUMNS)


def incidents(spark, rows):
    return spark.createDataFrame(rows, schemas.INCIDENTS)


def site(street0, street1, incidents, latitude, longitude, casualties=0, ratio=None):
    if ratio is None:
        ratio = casualties / incidents
    return (street0, street1, casualties, incidents, latitude, longitude, ratio)


def site_report(spark, rows):
    return spark.createDataFrame(rows, schemas.SITES)


def probes(spark, positions):
    rows = [(i + 1, 7, dt.datetime(2024, 1, 1, 8, 0, 0), lat, lon) for i, (lat, lon) in enumerate(positions)]
    return spark.createDataFrame(rows, schemas.PROBES)
