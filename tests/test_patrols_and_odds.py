"""Patrol sites against a plain greedy search, and factor odds on hand-written rows."""

import random

import pytest

from crashlens.operators import coverage, odds, sketches
from tests.rows import incident, incidents, site, site_report


def greedy(sites, n, radius):
    """Patrol sites by trying every site at every turn."""
    left, chosen = dict(sites), []
    near = lambda a, b: (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 < radius
    while len(chosen) < n:
        covers = {key: [other for other, (*at, _) in left.items() if near(place, at)] for key, (*place, _) in sites.items()}
        gain = {key: sum(left[other][2] for other in covered) for key, covered in covers.items()}
        best = min(gain, key=lambda key: (-gain[key], key))
        if not gain[best]:
            break
        chosen.append((*best, len(covers[best]), gain[best]))
        for other in covers[best]:
            del left[other]
    return chosen


def test_patrol_sites_equal_a_plain_greedy_search(spark):
    rng = random.Random(3)
    # Many ties and shared positions: places on a coarse lattice, few casualties each.
    sites = {(f"S{i:03}", ""): (40 + rng.randrange(12) / 400, -74 + rng.randrange(12) / 400, rng.randrange(4)) for i in range(150)}
    report = site_report(spark, [site(*key, 1, y, x, casualties) for key, (y, x, casualties) in sites.items()])
    got = coverage.patrol_sites(report, n=200).collect()
    expected = greedy(sites, 200, coverage.PATROL_SQ_DISTANCE)
    assert [tuple(r)[1:5] for r in got] == expected
    assert 5 < len(got) < 150
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert got[-1].covered_share == 1.0
    assert [tuple(r) for r in coverage.patrol_sites(report, n=3).collect()] == [tuple(r) for r in got[:3]]


def test_patrol_sites_of_odd_reports(spark):
    nowhere = site("NOWHERE", "", 1, float("nan"), -74.0, casualties=3)
    got = coverage.patrol_sites(site_report(spark, [nowhere, site("A", "", 1, 40.0, -74.0, casualties=1), site("B", "", 1, 41.0, -74.0)])).collect()
    assert [tuple(r) for r in got] == [(1, "A", "", 1, 1, 0.25)]
    assert coverage.patrol_sites(site_report(spark, [])).isEmpty()


def rows_of(factor, hour, hurt, unhurt, **change):
    return [incident(factor=factor, hour=hour, total=int(i < hurt), **change) for i in range(hurt + unhurt)]


def test_a_factor_is_not_blamed_for_its_hours(spark):
    # Half of all incidents at night hurt someone and a fifth by day, whatever the factor; glare is common at night.
    rows = rows_of("glare", 2, 8, 8) + rows_of("rain", 2, 2, 2, borough="queens") + rows_of("glare", 12, 1, 4) + rows_of("rain", 12, 4, 16)
    got = {r.factor: r for r in odds.factor_odds(incidents(spark, rows)).collect()}
    assert (got["glare"].incidents, got["glare"].hurt) == (21, 9)
    assert got["glare"].adjusted_odds == pytest.approx(1)
    assert got["glare"].crude_odds == pytest.approx(9 * 18 / (12 * 6))
    assert got["rain"].crude_odds == pytest.approx(12 * 6 / (9 * 18))


def test_odds_of_one_hour_and_of_lone_factors(spark):
    one_hour = odds.factor_odds(incidents(spark, rows_of("a", 5, 3, 4) + rows_of("b", 5, 2, 9) + rows_of("c", 5, 1, 0))).collect()
    assert [r.factor for r in one_hour] == ["a", "b", "c"]
    assert all(r.adjusted_odds == r.crude_odds for r in one_hour)
    assert one_hour[-1].adjusted_odds is None  # all of its incidents hurt someone
    alone = odds.factor_odds(incidents(spark, rows_of("a", 5, 1, 1))).collect()
    assert [tuple(r) for r in alone] == [("a", 2, 1, None, None)]
    assert odds.factor_odds(incidents(spark, [])).isEmpty()


def test_heavy_sites_keep_both_names_apart(spark):
    rows = [incident(street0="1:A", street1="B")] * 6 + [incident(street0="1", street1=":AB")] * 3 + [incident(street0="É", street1=None)]
    got = {(r.street0, r.street1): r.share_estimate for r in sketches.heavy_hitter_sites(incidents(spark, rows), min_share=0.2).collect()}
    assert got == {("1:A", "B"): 0.6, ("1", ":AB"): 0.3}
    many = [incident(street0="HOT")] * 500 + [incident(street0=f"S{i}") for i in range(1500)]
    (hot,) = sketches.heavy_hitter_sites(incidents(spark, many), min_share=0.1, tracked=128).collect()
    assert hot.street0 == "HOT"
    assert 0.25 <= hot.share_estimate <= 0.25 + 3.5 / 128
    assert sketches.heavy_hitter_sites(incidents(spark, [])).isEmpty()
