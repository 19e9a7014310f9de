"""Tests comparing the generic operators with brute-force results on random, skewed data."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from shelftick.operators.components import connected_components
from shelftick.operators.median import exact_median
from shelftick.operators.salting import salted_join, with_group_aggregates
from tests.compare import assert_same_rows

SERIES_SCHEMA = "key string, time timestamp_ntz, value int"


def generate_time_series(seed: int, num_samples: int = 1500) -> list[tuple]:
    """Generate sorted rows around the epoch; timestamps are unique per key but share minutes."""
    rng = random.Random(seed)
    start = datetime(1969, 12, 31, 23, 30)
    key_offsets = {
        (
            rng.choice(["hot", "hot", "warm", f"k{rng.randrange(60)}"]),
            rng.randrange(5000),
        )
        for _ in range(num_samples)
    }
    return [
        (key, start + timedelta(seconds=offset), rng.choice([1, 1, 1, 2, 3]))
        for key, offset in sorted(key_offsets)
    ]


def group_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


@pytest.mark.parametrize("band_width", [1, 7, 1000])
def test_exact_median(spark, band_width):
    rng = random.Random(5)
    groups = {
        size: [rng.randrange(-30, 30) for _ in range(size)]
        for size in [*range(1, 30), 900]
    }
    value_counts = [
        (size, *value_count)
        for size, values in groups.items()
        for value_count in Counter(values).items()
    ]
    df = spark.createDataFrame(value_counts, "size int, value int, tally bigint")
    expected = [
        (size, float(statistics.median(values))) for size, values in groups.items()
    ]
    assert_same_rows(exact_median(df, ["size"], "value", "tally", band_width), expected)


def test_salted_join_matches_unsalted_join(spark):
    df = spark.createDataFrame(
        [*generate_time_series(9), (None, None, 1)], SERIES_SCHEMA
    )
    total = F.sum("value").alias("total")
    totals_df = df.groupBy("key").agg(total)
    filtered_df = totals_df.where("total > 9")
    assert_same_rows(
        with_group_aggregates(df, "key", "time", total), df.join(totals_df, "key")
    )
    assert_same_rows(
        salted_join(df, filtered_df, "key", "time", "left"),
        df.join(filtered_df, "key", "left"),
    )


@pytest.mark.parametrize("partitions", [1, 7, 30])
def test_connected_components(spark, partitions):
    chain = [(node, node + 1) for node in range(150)]
    star = [(1000, node) for node in range(1001, 1200)]
    clique = list(combinations(range(2000, 2010), 2))
    edges_df = spark.createDataFrame(
        [*chain, *star, *clique, (9000, 9001)], "key1 int, key2 int"
    )
    members = defaultdict(list)
    for key, component in sorted(
        connected_components(edges_df.repartition(partitions)).collect()
    ):
        members[component].append(key)
    expected = [range(151), range(1000, 1200), range(2000, 2010), range(9000, 9002)]
    assert list(members.values()) == list(map(list, expected))
