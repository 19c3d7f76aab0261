"""Tests that skewed groups are split into slices and still match a standard window function."""

import random
from bisect import bisect_right
from itertools import accumulate, groupby

import pytest

from ledger_risk.operators.slicing import (
    LARGE_GROUP_SETTING,
    look_up,
    add_running_columns,
    slice_skewed_groups,
    with_bucket,
)
from ledger_risk.runtime import session_settings
from tests.support import assert_same_rows, physical_plan, collect_records, table

ORDER = ("hour", "seq")
COLUMNS = {
    "position": "place",
    "running": {"so_far": "value"},
    "totals": {"total": "value"},
    "previous": {"before": "value"},
}


def add(a, b):
    return b if a is None else a if b is None else a + b


def reference_window_rows(rows, key_fn):
    ordered = sorted(
        rows, key=lambda r: (key_fn(r), r["hour"] is None, r["hour"] or 0, r["seq"])
    )
    for _, group_rows in groupby(ordered, key_fn):
        group_rows = list(group_rows)
        values = [row["value"] for row in group_rows]
        sums = list(accumulate(values, add))
        for i, row in enumerate(group_rows):
            previous = values[i - 1] if i else None
            yield {
                **row,
                "place": i + 1,
                "so_far": sums[i],
                "total": sums[-1],
                "before": previous,
            }


@pytest.mark.parametrize("large_group_rows", [2, 8, 64, 10_000])
def test_running_columns_match_reference_window(spark, large_group_rows):
    rng = random.Random(1)
    df = table(
        spark,
        "key string, hour bigint, seq bigint, value bigint",
        [
            (
                rng.choice(["hot", "hot", "warm", None, f"k{rng.randrange(40)}"]),
                rng.choice([None, 5, 5, rng.randrange(-3, 30)]),
                seq,
                rng.choice([None, rng.randrange(-9, 9)]),
            )
            for seq in rng.sample(range(10**6), 600)
        ],
    )
    with session_settings(spark, {LARGE_GROUP_SETTING: large_group_rows}):
        actual = collect_records(add_running_columns(df, ["key"], ORDER, **COLUMNS))
    assert_same_rows(
        actual,
        list(reference_window_rows(collect_records(df), lambda row: str(row["key"]))),
    )


@pytest.mark.parametrize("length", [0, 1, 2, 7, 8, 9])
def test_with_bucket_matches_bisect_right(spark, length):
    edges = [2 * (index // 2) for index in range(length)]
    bucketed_df = with_bucket(
        spark.range(-1, 11), "bucket", "id", [str(edge) for edge in edges]
    )
    assert bucketed_df.collect() == [
        (value, bisect_right(edges, value)) for value in range(-1, 11)
    ]


@pytest.fixture(scope="module")
def a_third_in_one_hour(spark):
    return spark.range(600_000).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 5000)) AS key", "7 AS hour", "id * id AS seq"
    )


def test_hot_key_is_split_evenly_across_slices(a_third_in_one_hour):
    groups = slice_skewed_groups(a_third_in_one_hour, ["key"])
    assert [part.rows.count() for part in groups.apart()] == [400_000, 200_000]

    scanned_df = groups.scan(ORDER, position="place")
    ranked_df = scanned_df.selectExpr(
        "place", f"row_number() OVER ({groups.window(ORDER)}) AS n"
    )
    max_slice_rows, max_position = ranked_df.selectExpr("max(n)", "max(place)").first()
    assert max_slice_rows < 25_000
    assert max_position == 200_000


def test_lookup_does_not_shuffle_skewed_groups(spark, a_third_in_one_hour):
    counts_df = a_third_in_one_hour.groupBy("key").count().where("key != '1'")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        joined_df = look_up(a_third_in_one_hour, counts_df, ["key"])
        num_partitions = (
            joined_df.where("key = 'hot'")
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
        )
    assert num_partitions == a_third_in_one_hour.rdd.getNumPartitions()
    assert joined_df.count() == 600_000
    assert joined_df.exceptAll(
        a_third_in_one_hour.join(counts_df, "key", "left")
    ).isEmpty()


def test_slice_boundaries_are_not_parsed_per_row(a_third_in_one_hour):
    plan = physical_plan(
        add_running_columns(a_third_in_one_hour, ["key"], ORDER, position="place")
    )
    assert "json" not in plan.lower()


def test_plan_has_single_shuffle_without_skew(a_third_in_one_hour):
    uniform_df = a_third_in_one_hour.where("key != 'hot'")
    plan = physical_plan(
        add_running_columns(uniform_df, ["key"], ORDER, position="place")
    )
    assert plan.count("Exchange") == 1
