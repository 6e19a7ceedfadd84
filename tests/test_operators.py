"""Tests for the relational operators against brute-force results on small and skewed inputs."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from quotemill.operators.components import connected_components
from quotemill.operators.joins import asof_join, fits_broadcast, lookup_join
from quotemill.operators.merges import (
    conform_to_schema,
    replace_groups,
    replace_range,
    upsert,
)
from quotemill.operators.ordering import exact_median, with_running_totals
from quotemill.operators.timeseries import with_moving_averages, with_trailing_extremes
from quotemill.operators.versions import deduplicate_by_key
from tests.rows import INF, NAN, bag, make_df, march


def test_deduplicate_by_key_orders_nulls_lowest_and_nan_highest():
    df = make_df(
        "key string, rank double, label string",
        [
            ("a", None, "null"),
            ("a", -INF, "low"),
            (None, INF, "high"),
            (None, NAN, "nan"),
        ],
    )
    assert bag(deduplicate_by_key(df, ["key"], ["rank"]), "key", "label") == Counter(
        [("a", "low"), (None, "nan")]
    )


def skewed_rows(spark):
    key_expr = "CASE WHEN id < 30000 THEN 'hot' WHEN id < 31000 THEN NULL ELSE string(id % 500) END"
    return spark.range(60_000, numPartitions=60).selectExpr(f"{key_expr} AS key", "id")


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = skewed_rows(spark)
    lookup_df = make_df(
        "key string, n int", [("hot", 1), ("hot", 2), ("7", 3), (None, 4), ("none", 5)]
    )
    salted_df = lookup_join(skewed_df, lookup_df, ["key"], how, spread_by=["id"])
    assert bag(salted_df) == bag(skewed_df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "spread_by", ["id", "key"], ids=["distinct_rows", "exact_copies"]
)
def test_salted_join_distributes_hot_key_across_partitions(spark, setting, spread_by):
    setting("spark.sql.adaptive.enabled", "false")
    lookup_df = make_df("key string, n int", [("hot", 1)])
    joined_df = lookup_join(skewed_rows(spark), lookup_df, ["key"], "left", [spread_by])
    partition_sizes = bag(joined_df.select(spark_partition_id()))
    assert max(partition_sizes.values()) < 0.3 * partition_sizes.total()
    assert bag(joined_df, "n") == {(1,): 30_000, (None,): 30_000}


def test_fits_broadcast_handles_inflated_size_estimates(spark, setting):
    joined_df = spark.range(1000).join(spark.range(1000), "id")
    setting("spark.sql.autoBroadcastJoinThreshold", "20000")
    assert fits_broadcast(joined_df)
    assert not fits_broadcast(joined_df.selectExpr("repeat('x', 50)"))


def test_lookup_join_rejects_join_types_that_duplicate_lookup_rows(spark):
    with pytest.raises(ValueError, match="join type"):
        lookup_join(spark.range(1), spark.range(1), ["id"], "full", spread_by=["id"])


@pytest.mark.parametrize(
    ("same_day", "expected"),
    [(True, [None, "x", None, None]), (False, [None, None, "x", None])],
)
def test_asof_join_uses_latest_version_even_if_value_is_null(same_day, expected):
    df = make_df("key string, day date", [("a", march(day)) for day in (1, 2, 3, 4)])
    versions_df = make_df(
        "key string, since date, value string",
        [("a", march(2), "x"), ("a", march(3), None), ("b", march(1), "other")],
    )
    joined_df = asof_join(df, versions_df, "key", "day", "since", same_day=same_day)
    assert [row.value for row in joined_df.orderBy("day").collect()] == expected


STORED_ROWS = [
    ("a", 1, "old"),
    ("a", 2, "old"),
    ("a", 3, "old"),
    ("a", None, "old"),
    ("b", 2, "old"),
]
NULL_KEY_ROWS = [(None, 2, "old")] * 2


@pytest.mark.parametrize(
    ("merge", "batch", "expected"),
    [
        (
            partial(replace_range, key="key", date="day", start="start"),
            [("a", 1, "early"), ("a", 2, "new"), ("a", 2, "new"), ("b", 1, "early")],
            [
                ("a", 1, "old"),
                ("a", 2, "new"),
                ("a", 2, "new"),
                ("a", None, "old"),
                STORED_ROWS[-1],
            ],
        ),
        (
            partial(replace_groups, keys=["key"]),
            [("a", 9, "new"), ("c", 1, "new")],
            [("a", 9, "new"), ("c", 1, "new"), STORED_ROWS[-1]],
        ),
        (
            partial(upsert, keys=["key"], insert_only=["day"]),
            [("a", 9, None), ("c", 9, "new")],
            [
                *(("a", day, None) for day in (1, 2, 3, None)),
                ("c", 9, "new"),
                STORED_ROWS[-1],
            ],
        ),
    ],
    ids=["replace_range", "replace_groups", "upsert"],
)
def test_merges_are_idempotent_and_preserve_unmatched_keys(merge, batch, expected):
    schema = "key string, day int, value string"
    target_df = make_df(schema, STORED_ROWS + NULL_KEY_ROWS)
    batch_df = make_df(schema, batch).withColumn("start", lit(2))
    merged_df = merge(target_df, batch_df)
    assert (
        bag(merged_df)
        == bag(merge(merged_df, batch_df))
        == Counter(expected + NULL_KEY_ROWS)
    )
    assert bag(merge(target_df, batch_df.limit(0))) == bag(target_df)


def test_conform_to_schema_adds_drops_and_casts_columns():
    df = conform_to_schema(
        make_df("a int, b int", [(1, 2)]), {"c": "date", "a": "double"}
    )
    assert df.dtypes == [("c", "date"), ("a", "double")]
    assert bag(df) == Counter([(None, 1.0)])


@pytest.mark.usefixtures("many_tasks")
def test_running_totals_across_partitions():
    rng = random.Random(1)
    groups = ["hot"] * 6 + ["cold", None]
    rows = [
        (rng.choice(groups), rng.choice([0, 0, rng.randrange(99)]), n)
        for n in range(3000)
    ]
    rows_by_group = defaultdict(list)
    for group, value, n in rows:
        rows_by_group[group].append((value, n))
    expected = Counter(
        (n, position, sum(v for v, _ in sorted_rows[:position]), len(sorted_rows))
        for sorted_rows in map(sorted, rows_by_group.values())
        for position, (_, n) in enumerate(sorted_rows, 1)
    )
    source_df = make_df("key string, value int, n int", rows)
    ranked_df = with_running_totals(
        source_df, ["key"], ["value", "n"], {"total": col("value")}
    )
    assert bag(ranked_df, "n", "position", "total", "group_size") == expected


def test_exact_median():
    rng = random.Random(2)
    groups = {
        None: [1.0, 1000.0],
        "one": [-3.5],
        "tied": [0.0] * 500 + [1.0, -1.0, -0.0],
        "dense": [1 + rng.random() / 1e6 for _ in range(200)],
        "infinite": [-INF, 2.0, INF],
        **{str(n): [round(rng.gauss(0, 2), 1) for _ in range(n)] for n in range(2, 40)},
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    source_df = make_df("key string, value double", [*rows, ("void", None)])
    medians = dict(exact_median(source_df, ["key"], "value", "median").collect())
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def make_series_df(values: dict[date, float]):
    rows = [("A", day, value) for day, value in values.items()]
    return make_df("ticker string, trade_date date, value double", rows)


def test_moving_averages_are_exact_after_outlier_leaves_window():
    values = [1e300, *map(float, range(1, 30))]
    series_df = make_series_df({march(day): value for day, value in enumerate(values)})
    result_rows = (
        with_moving_averages(series_df, "value", [4, 6], "mean")
        .orderBy("trade_date")
        .collect()
    )
    for n in (4, 6):
        means = [
            statistics.fmean(values[end - n : end]) for end in range(n, len(values) + 1)
        ]
        assert [row[f"mean_{n}"] for row in result_rows] == [None] * (n - 1) + means


@pytest.mark.parametrize("length", [1, 7, 30])
def test_trailing_extremes(length):
    rng = random.Random(length)
    days = (
        date(1970, 1, 1) + timedelta(day) for day in rng.sample(range(-200, 200), 150)
    )
    values = {day: rng.random() for day in days}
    for row in with_trailing_extremes(
        make_series_df(values), "value", length
    ).collect():
        window_values = [
            v for day, v in values.items() if 1 <= (row.trade_date - day).days <= length
        ]
        assert row.trailing_high == max(window_values, default=None)
        assert row.trailing_low == min(window_values, default=None)


def test_connected_components_handles_long_chains_stars_and_cycles():
    chain = random.Random(3).sample(range(100), 100)
    star_edges = [(999, node) for node in range(200, 300)]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        *star_edges,
        (500, 500),
        (601, 600),
        (600, 601),
    ]
    component_by_node = dict(
        connected_components(make_df("a int, b int", edges), "a", "b").collect()
    )
    assert component_by_node == {
        **dict.fromkeys(range(1, 100), 0),
        **dict.fromkeys([*range(201, 300), 999], 200),
        601: 600,
    }
