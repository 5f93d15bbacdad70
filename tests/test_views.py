"""Edge-case tests for the dashboard views, with hand-calculated expected results."""

import re
from datetime import date

from funnelhouse.plans import daily, loads, views
from funnelhouse.plans.warehouse import Warehouse
from funnelhouse.web.funnel import channel_funnel
from tests.compare import assert_rows
from tests.rows import enrolment, event, create_inputs, lead

AS_OF = date(2025, 3, 31)


def create_warehouse(spark, folder, **rows) -> Warehouse:
    inputs = create_inputs(spark, folder / "input", **rows)
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    loads.backfill_all(
        warehouse, inputs.raw_enrolments(), inputs.raw_leads(), inputs.path("ga_events")
    )
    return warehouse


def test_null_channel_reports_sessions_and_purchases_in_separate_rows(spark, tmp_path):
    rows = [
        event(name, "2025-03-31", channel=channel, order="1")
        for name in ("session_start", "session_start", "purchase")
        for channel in (None, "a/b")
    ]
    assert_rows(
        channel_funnel(create_inputs(spark, tmp_path, ga_events=rows).events()),
        [
            (AS_OF, "a/b", 2, 1, 1, 1, 1.0, 0.5),
            (AS_OF, None, 2, 1, 0, 0, 0.0, 0.0),
            (AS_OF, None, 0, 0, 1, 1, None, None),
        ],
    )


def test_rolling_rates_span_calendar_days_and_exclude_low_traffic_days(spark, tmp_path):
    def make_daily_events(
        event_date, num_sessions, num_orders, channel="Google/organic"
    ):
        session_events = [
            event("session_start", event_date, f"v{n}", channel)
            for n in range(num_sessions)
        ]
        return session_events + [
            event("purchase", event_date, f"v{n}", channel, str(n))
            for n in range(num_orders)
        ]

    rows = [
        *make_daily_events("2024-12-31", 300, 300),
        *make_daily_events("2025-01-01", 250, 50),
        *make_daily_events("2025-01-02", 200, 200),
        *make_daily_events("2025-01-30", 250, 0),
        *make_daily_events("2025-01-31", 250, 25),
        *make_daily_events("2025-01-31", 250, 25, "newsletter/email"),
    ]
    views.create_temp_view(
        create_warehouse(spark, tmp_path, ga_events=rows),
        views.PAID_CHANNELS_VIEW,
        AS_OF,
    )
    assert_rows(
        spark.sql(
            f"SELECT day(event_dt), conv_rate_users, conv_rate_users_30d FROM {views.PAID_CHANNELS_VIEW}"
        ),
        [(1, 0.2, 0.2), (30, 0.0, 0.1), (31, 0.1, 0.05)],
    )


def test_top_channels_sort_rates_lexicographically_by_default(spark, tmp_path):
    rows = [
        (AS_OF, "ten", 100, 10),
        (AS_OF, "nine", 200, 19),
        (AS_OF, None, 0, 3),
        (date(2025, 2, 28), "old", 1, 9),
    ]
    funnel_df = spark.createDataFrame(
        rows, "event_dt date, channel string, users long, purchasers long"
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.channel_funnel.overwrite(
        funnel_df.unionByName(warehouse.channel_funnel.read(), allowMissingColumns=True)
    )

    def get_ranked_channels(**options):
        view_df = views.create_temp_view(
            warehouse, views.TOP_CHANNELS_VIEW, AS_OF, views.top_channels_sql(**options)
        )
        return [row.channel for row in view_df.collect()]

    assert get_ranked_channels() == ["nine", "ten", None]
    assert get_ranked_channels(numeric_order=True, top=1) == ["ten"]


def test_lead_time_joins_on_either_key_and_matches_missing_keys_by_default(
    spark, tmp_path
):
    leads = [
        lead("2025-03-01 00:00", "a@mail.example", "1"),
        lead("2025-02-28 23:00", "other@mail.example", "2"),
        lead("2025-03-01 01:00", None, "3"),
        lead("2025-03-01 02:00:01", "late@mail.example", "4"),
        lead("2023-12-31 23:59", "a@mail.example", "1"),
    ]
    enrolments = [
        enrolment(1, "2025-03-01 02:00:18", "a@mail.example", "2", brand="Others"),
        enrolment(2, "2025-03-01 02:00:00", "", "9", brand=None),
        enrolment(3, "2025-03-01 02:00:00", "late@mail.example", "4"),
    ]
    warehouse = create_warehouse(
        spark, tmp_path, crm_leads=leads, crm_enrolments=enrolments
    )
    brand_row = ("Others", 1, 3.01, 3.01)
    assert_rows(
        views.create_temp_view(warehouse, views.LEAD_TIME_VIEW, AS_OF),
        [brand_row, ("Unknown", 1, 1.0, 1.0), ("Others", 2, 2.0, 1.0)],
    )
    strict_df = views.create_temp_view(
        warehouse, views.LEAD_TIME_VIEW, AS_OF, views.lead_time_sql(match_missing=False)
    )
    assert_rows(strict_df, [brand_row, brand_row])


def test_published_views_reflect_new_loads_and_as_of_dates_across_spark_sessions(
    spark, tmp_path
):
    def make_input_rows(num_sessions: int, touch_time: str) -> dict:
        return {
            "ga_events": [
                event("session_start", "2025-03-31", f"v{n}")
                for n in range(num_sessions)
            ],
            "crm_leads": [lead(f"2025-03-31 {touch_time}", "a@mail.example")],
            "crm_enrolments": [enrolment(1, "2025-03-31 12:00:00", "a@mail.example")],
        }

    def collect_metrics() -> list[list]:
        view_dfs = (
            reader_session.table(views.published_name(warehouse, view))
            for view in views.DEFINITIONS
        )
        view_columns = zip(
            view_dfs, ("sessions", "users", "avg_hours_lead_to_inscricao")
        )
        return [
            [row[column] for row in view_df.collect()]
            for view_df, column in view_columns
        ]

    warehouse = create_warehouse(spark, tmp_path, **make_input_rows(201, "11:00"))
    reader_session = spark.newSession()
    views.publish(warehouse, AS_OF)
    assert collect_metrics() == [[201], [201], [1.0, 1.0]]

    updated_inputs = create_inputs(
        spark, tmp_path / "later", **make_input_rows(300, "09:00")
    )
    daily.catch_up(warehouse, updated_inputs.path("ga_events"), AS_OF, AS_OF)
    loads.load_leads(warehouse, updated_inputs.raw_leads(), AS_OF)
    assert collect_metrics() == [[300], [300], [3.0, 3.0]]
    for as_of in (date(2025, 3, 30), None):
        views.set_as_of(warehouse, as_of)
        assert collect_metrics() == [[300], [], [None]]


def test_published_views_prune_date_partitions(spark, tmp_path):
    times = ["2023-06-01 00:00:00", "2025-03-20 00:00:00"]
    events = [
        event(name, ts, order="1")
        for name in ("session_start", "purchase")
        for ts in times
    ]
    crm_rows = {
        "crm_leads": [lead(ts) for ts in times],
        "crm_enrolments": [enrolment(1, ts) for ts in times],
    }
    warehouse = create_warehouse(spark, tmp_path, ga_events=events, **crm_rows)
    views.publish(warehouse, AS_OF)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    for view in views.DEFINITIONS:
        view_df = session.table(views.published_name(warehouse, view))
        view_df.collect()
        leaves = view_df._jdf.queryExecution().executedPlan().collectLeaves()
        scans = [
            leaves.apply(n)
            for n in range(leaves.size())
            if re.match("Scan parquet", leaves.apply(n).nodeName())
        ]
        assert {scan.metrics().apply("numPartitions").value() for scan in scans} == {1}
