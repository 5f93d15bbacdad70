"""Compare operators with brute-force results, lowering thresholds so small inputs exercise the large-input paths."""

import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelhouse.operators import skew
from funnelhouse.operators.components import connected_components
from funnelhouse.operators.intervals import sessionise
from funnelhouse.operators.percentiles import exact_percentiles
from funnelhouse.operators.ranking import with_rank
from funnelhouse.operators.timeline import with_running_aggregates, with_previous
from funnelhouse.operators.typos import one_edit_pairs
from tests.compare import assert_rows, sorted_rows

SKEWED_ROWS = [
    ("hot" if n % 3 else [None, "a", "b", "only here"][n % 4], n) for n in range(600)
]
LOOKUP = {"hot": 1, None: 2, "a": 3, "b": 4, "unused": 5}


@pytest.fixture
def skewed(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PART", 10)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 3)
    df = spark.createDataFrame(SKEWED_ROWS, "key string, n long")
    return df, spark.createDataFrame(LOOKUP.items(), "key string, v long")


@pytest.mark.parametrize("broadcast", [False, True])
@pytest.mark.parametrize(
    "how, expected",
    [
        ("inner", [(key, n, LOOKUP[key]) for key, n in SKEWED_ROWS if key in LOOKUP]),
        ("left", [(key, n, LOOKUP.get(key)) for key, n in SKEWED_ROWS]),
        ("left_semi", [(key, n) for key, n in SKEWED_ROWS if key in LOOKUP]),
        ("left_anti", [(key, n) for key, n in SKEWED_ROWS if key not in LOOKUP]),
    ],
)
def test_lookup_join_matches_null_safe_join(skewed, how, expected, broadcast):
    assert_rows(skew.lookup_join(*skewed, ["key"], how, broadcast), expected)


def test_lookup_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PART", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(20_000).withColumn("key", (F.col("id") < 0).cast("long"))
    joined_df = skew.lookup_join(df, session.range(5).toDF("key"), ["key"])
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5_000


def test_group_join_returns_each_lookup_row_once(skewed):
    df, lookup_df = skewed
    counts = Counter(key for key, n in SKEWED_ROWS if n > LOOKUP.get(key, 0))
    count_above = F.count(F.when(F.col("n") > F.col("v"), 1))
    assert_rows(
        skew.group_join(lookup_df, df, ["key"], count_above),
        [(key, v, counts[key]) for key, v in LOOKUP.items()],
    )


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    assert skew.fits_broadcast(spark.range(1000))
    assert not skew.fits_broadcast(spark.range(20).select(F.repeat(F.lit("x"), 2**20)))


@pytest.fixture(scope="module")
def points():
    choice = Random(3).choice
    return [
        (choice([None, "a", "a"]), choice(range(-30, 31)), choice([None, 1, 2, 5]))
        for _ in range(200)
    ]


def test_running_aggregates_span_slice_boundaries(spark, points):
    df = spark.createDataFrame(points, "key string, at long, before long").withColumn(
        "after", F.col("before")
    )

    def aggregate(agg_func, key, in_window):
        values = [
            value
            for row_key, at, value in points
            if row_key == key and in_window(at) and value is not None
        ]
        return agg_func(values) if values else None

    expected = [
        (key, at, aggregate(sum, key, at.__ge__), aggregate(min, key, at.__le__))
        for key, at, _ in points
    ]
    assert_rows(
        with_running_aggregates(
            df, ["key"], "at", {"before": F.sum}, {"after": F.min}, slice_width=7
        ),
        expected,
    )


def test_with_previous_spans_slice_boundaries(spark, points):
    ordered_rows = sorted({(str(key), at, value) for key, at, value in points if value})
    expected = [
        (*row, prev[2] if prev[0] == row[0] else None)
        for prev, row in zip([("",), *ordered_rows], ordered_rows)
    ]
    df = spark.createDataFrame(ordered_rows, "key string, at long, value long")
    assert_rows(
        with_previous(df, ["key"], "at", "value", "previous", slice_width=7), expected
    )


def test_exact_percentiles(spark, points):
    rows = [(key, at) for key, at, _ in points] + [("a", None), ("no values", None)]
    expected = [("no values", 1, 0, None, None, None)]
    for key in (None, "a"):
        values = sorted(at for row_key, at, _ in points if row_key == key)
        percentiles = [
            values[math.ceil(len(values) * percent / 100) - 1]
            for percent in (1, 50, 100)
        ]
        expected.append((key, len(values) + (key == "a"), len(values), *percentiles))
    df = spark.createDataFrame(rows, "key string, value long")
    assert_rows(
        exact_percentiles(df, ["key"], "value", (1, 50, 100), slice_width=7), expected
    )


def test_with_rank_matches_window_rank(spark, points):
    df = spark.createDataFrame(points, "key string, at long, value long")
    expected_df = df.withColumn(
        "rank", F.rank().over(Window.partitionBy("key").orderBy(F.desc("at")))
    )
    assert_rows(with_rank(df, ["key"], "at", "rank"), sorted_rows(expected_df))


def test_session_ends_only_when_inactivity_gap_is_exceeded(spark):
    gap = timedelta(minutes=30)
    start = datetime(1969, 12, 31, 23, 20, tzinfo=UTC)
    timestamps = [
        start,
        start,
        start + gap,
        start + 2 * gap,
        start + 3 * gap + timedelta(microseconds=1),
    ]
    events = spark.createDataFrame(
        [("v", ts, 1) for ts in timestamps],
        "visitor string, time timestamp, events long",
    )
    sessions = sessionise(events, ["visitor"], "time", gap, {"events": F.sum})
    assert_rows(sessions.select("session_number", "events"), [(1, 4), (2, 1)])


def test_connected_components_handles_chain_star_and_self_loop(spark):
    chain = [(f"chain {n}", f"chain {n + 1}") for n in range(60)]
    star = [("star", f"star {n}") for n in range(200)]
    edges = spark.createDataFrame(
        [*chain, *star, *star, ("loop", "loop"), ("pair 1", "pair 2")],
        "a string, b string",
    )
    members = connected_components(edges).collect()
    assert sorted(Counter(component for _, component in members).values()) == [
        1,
        2,
        61,
        201,
    ]
    assert all(node.split()[0] == component.split()[0] for node, component in members)


def test_one_edit_pairs_matches_brute_force(spark):
    alphabet = "ab🎓"
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product(alphabet, repeat=length)
    ]

    def generate_edits(text):
        splits = [(text[:n], text[n:]) for n in range(len(text) + 1)]
        return {
            head + char + tail[skip:]
            for head, tail in splits
            for char in ("", *alphabet)
            for skip in (0, 1)
        } - {text}

    df = spark.createDataFrame([(text,) for text in texts], "x string")
    expected = [
        (text, variant)
        for text in texts
        for variant in generate_edits(text) & set(texts)
    ]
    assert_rows(one_edit_pairs(df, "x", df.toDF("y"), "y"), expected)
