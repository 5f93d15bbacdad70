"""Compare sketch estimates with exact results, on sample tables and at cardinalities that saturate the sketches."""

from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from funnelhouse.sketches import audiences, behaviour, queries
from tests.compare import run_reference_query


@pytest.fixture(scope="module", params=["sample_folder", "messy_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def events(folder):
    pdf = (
        run_reference_query(folder, "channel_events")
        .to_pandas()
        .dropna(subset="user_pseudo_id")
    )
    dates = pd.to_datetime(pdf.event_date)
    week, month = (dates.dt.to_period(freq).dt.start_time.dt.date for freq in "WM")
    return pdf.assign(week=week, month=month)


def test_reach(spark, folder, events):
    visits = events[events.is_session].dropna(subset="channel").assign(all="")
    exact = {
        (grain, start or None, channel): group.user_pseudo_id
        for grain in ("week", "month", "all")
        for (start, channel), group in visits.groupby([grain, "channel"])
    }
    estimates = queries.approx_channel_reach(spark, folder).collect()
    assert len(estimates) == len(exact)
    for *key, sessions, users in estimates:
        assert sessions == len(exact[tuple(key)])
        assert users == pytest.approx(exact[tuple(key)].nunique(), rel=0.05, abs=2)


def test_overlap(spark, folder, events):
    visitors = {
        channel: list(group)
        for channel, group in events[events.is_session]
        .groupby("channel")
        .user_pseudo_id
    }
    top_channels = sorted(
        sorted(visitors, key=lambda channel: (-len(visitors[channel]), channel))[:10]
    )
    estimates = sorted(queries.approx_channel_overlap(spark, folder).collect())
    assert [row[:2] for row in estimates] == list(combinations(top_channels, 2))
    for a, b, approx_union, approx_intersection in estimates:
        union = set(visitors[a]) | set(visitors[b])
        intersection = set(visitors[a]) & set(visitors[b])
        assert approx_union == pytest.approx(len(union), rel=0.05, abs=2)
        assert approx_intersection == pytest.approx(
            len(intersection), abs=max(2, 0.02 * len(union))
        )


def test_time_to_purchase(spark, folder, events):
    first_sessions = (
        events[events.is_session]
        .sort_values(["event_ts", "channel"])
        .drop_duplicates("user_pseudo_id")
    )
    pairs = first_sessions.merge(
        events[events.is_order], on="user_pseudo_id", suffixes=("", "_order")
    )
    pairs["wait"] = (
        (pairs.event_ts_order - pairs.event_ts) // pd.Timedelta(seconds=1) / 3600
    )
    hours_by_buyer = (
        pairs[pairs.wait >= 0]
        .fillna({"channel": ""})
        .groupby(["channel", "user_pseudo_id"])
        .wait.min()
    )

    estimates = queries.approx_time_to_purchase(spark, folder).collect()
    assert sum(row.buyers for row in estimates) == len(hours_by_buyer)
    for channel, count, *percentiles in estimates:
        hours = hours_by_buyer[channel or ""].to_numpy()
        assert count == len(hours)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert (
                value in hours
                and (hours < value).mean() <= quantile + 0.01
                and (hours <= value).mean() >= quantile - 0.01
            )


def test_frequent_visitors(spark, folder, events):
    counts = events.groupby(["month", "user_pseudo_id"]).size()
    totals = events.groupby("month").size()
    estimates = queries.approx_frequent_visitors(spark, folder).collect()
    assert {key for key, count in counts.items() if count > 0.01 * totals[key[0]]} <= {
        row[:2] for row in estimates
    }
    for month, visitor, month_events, estimate in estimates:
        assert month_events == totals[month]
        assert (
            abs(estimate - counts[month, visitor])
            <= 0.005 * month_events
            <= counts[month, visitor]
        )


def test_saturated_sketches_stay_within_size_and_error_bounds(spark):
    row_id = F.col("id")
    # Channel 0 has visitors 0 to 299,999 and channel 1 has 200,000 to 499,999. The remaining events belong to one bot.
    visitor = F.when(row_id >= 600_000, "bot").otherwise(
        (F.floor(row_id / 2) + row_id % 2 * 200_000).cast("string")
    )
    events = spark.range(607_000).select(
        F.make_date(F.lit(2025), F.lit(3), (row_id % 7 + 1).cast("int")).alias(
            "event_date"
        ),
        F.lit("session_start").alias("event_name"),
        visitor.alias("user_pseudo_id"),
        (row_id % 2).cast("string").alias("source"),
        F.lit("cpc").alias("medium"),
    )
    summaries = audiences.daily_summaries(events)
    assert summaries.agg(F.max(F.octet_length("visitors"))).first()[0] < 20_000
    for row in audiences.reach(summaries).where("grain = 'all'").collect():
        assert row.approx_users == pytest.approx(300_000, rel=0.05)
    ((_, _, approx_union, approx_intersection),) = audiences.overlap(events).collect()
    assert approx_union == pytest.approx(
        500_000, rel=0.05
    ) and approx_intersection == pytest.approx(100_000, abs=10_000)
    ((_, frequent_visitor, _, estimate),) = behaviour.frequent_visitors(
        events
    ).collect()
    assert frequent_visitor == "bot" and estimate == pytest.approx(7000, abs=3000)
