"""Cleaning rules on hand-built records."""

import pytest
from pyspark.sql import functions as F

from crashlens.functions import text
from crashlens.operators import cleaning
from tests.rows import records


def clean_one(spark, **change):
    rows = cleaning.clean_collisions(records(spark, change)).collect()
    return rows[0] if rows else None


def test_documented_example(spark):
    row = clean_one(spark)
    assert tuple(row)[1:] == (9, "QUEENS", 40.701, -73.999, "OAK AVENUE", "ELM STREET", 4, 1, 0, 3, "glare")


@pytest.mark.parametrize(
    "on, cross, off, street0, street1",
    [
        ("ELM ST", "OAK AVE", "", "OAK AVE", "ELM ST"),
        (" OAK   AVE ", "ELM ST", "1 PIER RD", "OAK AVE", "ELM ST"),
        ("10 AVE", "9 ST", "", "9 ST", "10 AVE"),
        ("ELM ST", None, "1 PIER RD", "ELM ST", ""),
        ("", "", "1 Pier Rd", "1 PIER RD", ""),
        ("ELM ST", "ELM ST", "", "ELM ST", "ELM ST"),
        ("elm st", "OAK AVE", "", "ELM ST", "OAK AVE"),
        ("O'HARA\tST", "OAK AVE", None, "OAK AVE", "O'HARA ST"),
    ],
)
def test_street_keys(spark, on, cross, off, street0, street1):
    row = clean_one(spark, on_street=on, cross_street=cross, off_street=off)
    assert (row["street0"], row["street1"]) == (street0, street1)


def test_no_street_at_all_is_rejected(spark):
    df = records(spark, {"on_street": None, "cross_street": "  ", "off_street": None})
    assert [r["reason"] for r in cleaning.rejected_collisions(df).collect()] == ["no_street"]


@pytest.mark.parametrize(
    "raw, hour",
    [("0:00", 0), ("09:59", 9), ("23:59:59", 23), ("7", 7), ("12:3O", 12), (" 8:15", 8),
     ("n/a", None), ("", None), ("9.5", None), ("24:00", None), ("25:00", None), (None, None), ("123:00", None)],
)
def test_hour_of_day(spark, raw, hour):
    got = spark.createDataFrame([(raw,)], "t string").select(text.hour_of_day(F.col("t"))).first()[0]
    assert got == hour


@pytest.mark.parametrize(
    "raw, factor",
    [(None, "unspecified"), ("", "unspecified"), ("80", "unspecified"), ("Ice", "unspecified"),
     ("N/A", "unspecified"), ("Illnes", "illness"), ("ILLNES", "illnes"), ("Rain", "rain"),
     (" Alcohol  Involvement", "alcohol involvement"), ("  Ice ", "unspecified")],
)
def test_factor_normalisation(spark, raw, factor):
    cleaned = text.normalize_factor(text.squeeze_spaces(F.col("f")))
    got = spark.createDataFrame([(raw,)], "f string").select(cleaned).first()[0]
    assert got == factor


def test_whitespace_rules(spark):
    # Tabs, line breaks and runs collapse; a no-break space is not whitespace.
    got = spark.createDataFrame([(" a\t\tb \n c d \x0b",)], "s string").select(
        text.squeeze_spaces(F.col("s"))
    ).first()[0]
    assert got == "a b c d"


@pytest.mark.parametrize(
    "change, reason",
    [
        ({"time_text": None}, "bad_time"),
        ({"time_text": "n/a"}, "bad_time"),
        ({"time_text": "25:00"}, "bad_time"),
        ({"borough": "   "}, "no_borough"),
        ({"borough": None}, "no_borough"),
        ({"motorist_killed": None}, "null_counter"),
        ({"latitude": None}, "bad_position"),
        ({"latitude": 0.0}, "bad_position"),
        ({"longitude": float("nan")}, "bad_position"),
        ({"latitude": 91.0}, "bad_position"),
        ({"longitude": -739.99}, "bad_position"),
        ({"time_text": "x", "borough": "", "latitude": None}, "bad_time"),
        ({"borough": "", "motorist_killed": None}, "no_borough"),
    ],
)
def test_rejection_reason_is_first_failing_rule(spark, change, reason):
    df = records(spark, change)
    assert cleaning.clean_collisions(df).count() == 0
    assert [r["reason"] for r in cleaning.rejected_collisions(df).collect()] == [reason]


def test_all_zero_counters_are_kept_and_repeats_stay(spark):
    zero = {c: 0 for c in ["pedestrians_injured", "pedestrians_killed", "cyclist_injured",
                           "cyclist_killed", "motorist_injured", "motorist_killed"]}
    df = records(spark, zero, zero)
    rows = cleaning.clean_collisions(df).collect()
    assert len(rows) == 2 and all(r["total"] == 0 for r in rows)


def test_borough_keeps_case_and_squeezes(spark):
    assert clean_one(spark, borough="  Staten   Island ")["borough"] == "Staten Island"


def test_clean_and_rejected_partition_the_input(spark):
    df = records(spark, {}, {"time_text": None}, {"latitude": 0.0}, {"on_street": "", "cross_street": ""})
    assert cleaning.clean_collisions(df).count() + cleaning.rejected_collisions(df).count() == 4


def test_cleaning_plan_has_no_shuffle(spark):
    df = records(spark, {}, {"time_text": None})
    plan = cleaning.clean_collisions(df)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_swapping_street_names_keeps_the_site(spark):
    import random

    # Made-up street names with odd spacing, case, apostrophes and non-ASCII letters.
    rng = random.Random(3)
    pieces = ["ELM", "oak", "O'HARA", "PEÑA", "9", "10", "AVE", "st", " ", "\t", "  ", " ", "É", "z"]
    pairs = []
    for i in range(300):
        a = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 4)))
        b = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 4)))
        pairs.append({"on_street": a, "cross_street": b, "off_street": "1 PIER RD"})
        pairs.append({"on_street": b, "cross_street": a, "off_street": "1 PIER RD"})
    rows = cleaning.clean_collisions(records(spark, *pairs)).orderBy("collision_id").collect()
    keys = {r.collision_id: (r.street0, r.street1) for r in rows}
    for i in range(0, len(pairs), 2):
        assert keys.get(i + 1) == keys.get(i + 2)
