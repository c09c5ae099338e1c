import random
from datetime import date, timedelta
from itertools import combinations

import pytest

from skyledger.operators.copies import find_pairs_sharing_days
from tests.building import collect_row_counts

START_DATE = date(2018, 1, 1)


def brute_force_duplicate_pairs(station_days, min_days):
    days_by_station = {}
    for station, *day in station_days:
        days_by_station.setdefault(station, set()).add(tuple(day))
    shared_days_by_pair = {
        (a, b): days_by_station[a] & days_by_station[b]
        for a, b in combinations(sorted(days_by_station), 2)
    }
    return {
        (*pair, len(shared_days), min(shared_days)[0], max(shared_days)[0]): 1
        for pair, shared_days in shared_days_by_pair.items()
        if len(shared_days) >= min_days
    }


@pytest.mark.parametrize(
    ("min_days", "patterns", "presence"),
    [(3, "ab", 0.7), (3, "aaab", 1.0), (1, "abcd", 0.3)],
)
def test_pairs_and_counts_match_brute_force(spark, min_days, patterns, presence):
    rng = random.Random(min_days)
    station_days = [
        (f"{station:02}", START_DATE + timedelta(day), rng.choice(patterns))
        for station in range(40)
        for day in range(12)
        if rng.random() < presence
    ]
    station_days_df = spark.createDataFrame(
        station_days, "station string, obs_date date, pattern string"
    )
    pairs_df = find_pairs_sharing_days(station_days_df, min_days, holders_per_bucket=4)
    assert collect_row_counts(pairs_df) == brute_force_duplicate_pairs(
        station_days, min_days
    )


def test_patterns_shared_by_all_stations_do_not_cause_join_explosion(spark):
    # A naive self-join on these two days would produce 400 million rows.
    defaults_df = spark.range(20_000).selectExpr(
        "string(id) AS station",
        "explode(array(DATE '2018-01-01', DATE '2018-01-03')) AS obs_date",
        "'default' AS pattern",
    )
    duplicates_df = spark.createDataFrame(
        [(s, date(2018, 1, 2), "own") for s in "12"], defaults_df.schema
    )
    pairs_df = find_pairs_sharing_days(defaults_df.union(duplicates_df), min_days=3)
    assert collect_row_counts(pairs_df) == {
        ("1", "2", 3, START_DATE, date(2018, 1, 3)): 1
    }
