"""SQL definitions of the three dashboard views over the warehouse tables.

Views reference tables by path. Spark resolves the paths and prunes date partitions on every query, so every
reader sees all completed loads, including those from other applications. Catalog tables would go stale: each
session caches a table's file listing until that same session refreshes it.
"""

from datetime import date
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelhouse.crm.first_contact import ENROLMENT_LOOK_BACK_DAYS, TOUCH_LOOK_BACK_DAYS
from funnelhouse.functions.contacts import EMPTY_HASH, UNKNOWN_BRAND
from funnelhouse.functions.events import SESSION_START
from funnelhouse.periods import REPORTING_START, Period
from funnelhouse.plans.warehouse import Warehouse
from funnelhouse.sources.storage import Folder
from funnelhouse.sources.tables import limit_listing_tasks, write_table

PAID_CHANNELS_VIEW = "paid_channel_conversion_view"
TOP_CHANNELS_VIEW = "top_channels_view"
LEAD_TIME_VIEW = "lead_to_enrolment_time_view"

# A channel counts as paid if its name contains one of these platforms, so google/organic also matches.
PAID_PLATFORMS = "facebook|fb|meta|instagram|tiktok|google|gads"

# Label for the all-brands total row.
ALL_BRANDS = "Others"

RANKING_LOOK_BACK_DAYS = 30


def ranking_period(as_of: date) -> Period:
    return Period(as_of, as_of).extended_back(RANKING_LOOK_BACK_DAYS)


def _look_back_filter_sql(date_col: str, look_back_days: int) -> str:
    return f"{date_col} >= date_sub($as_of, {look_back_days}) AND {date_col} <= $as_of"


def _hundredths_sql(dividend: str, divisor: str) -> str:
    """Build SQL for a quotient in hundredths, rounded half up. Integer arithmetic avoids floating-point error."""
    return f"((CAST({dividend} AS DECIMAL(30, 0)) * 200 + {divisor}) DIV (nullif({divisor}, 0) * 2))"


def paid_channels_sql(
    since: date = REPORTING_START,
    session_threshold: int = 200,
    platforms: str = PAID_PLATFORMS,
) -> str:
    """Build SQL for the daily and rolling 30-day conversion rates of paid channels on high-traffic days.

    Low-traffic days are filtered out first, so they are also excluded from the rolling rates. The first grouping
    key includes the user or order ID (``member``), which avoids skew by spreading a dominant channel across all tasks.
    """
    return f"""
        WITH members AS (
            SELECT event_date AS event_dt, source || '/' || medium AS channel, role, member, count(*) AS n
            FROM (
                SELECT event_date, source, medium, 'user' AS role, user_pseudo_id AS member
                FROM $events WHERE event_name = '{SESSION_START}'
                UNION ALL
                SELECT event_date, source, medium, stack(2, 'purchaser', user_pseudo_id, 'order', transaction_id)
                FROM $purchases)
            WHERE event_date >= DATE '{since}' AND lower(source || '/' || medium) RLIKE r'{platforms}'
            GROUP BY ALL
        ), days AS (
            SELECT event_dt, channel, sum(if(role = 'user', n, 0)) AS sessions,
                   count(member) FILTER (WHERE role = 'user') AS users,
                   count(member) FILTER (WHERE role = 'purchaser') AS purchasers,
                   count(member) FILTER (WHERE role = 'order') AS orders
            FROM members GROUP BY ALL
        )
        SELECT *, try_divide(purchasers, users) AS conv_rate_users, try_divide(orders, sessions) AS conv_rate_sessions,
               try_divide(sum(purchasers) OVER recent, sum(users) OVER recent) AS conv_rate_users_30d,
               try_divide(sum(orders) OVER recent, sum(sessions) OVER recent) AS conv_rate_sessions_30d
        FROM days WHERE sessions > {session_threshold}
        WINDOW recent AS (PARTITION BY channel ORDER BY unix_date(event_dt) RANGE 29 PRECEDING)"""


def top_channels_sql(top: int = 20, numeric_order: bool = False) -> str:
    """Build SQL for the top channels by user conversion rate over 31 days, counting each visitor once per day.

    The dashboard sorts the rate lexicographically, which ranks ``9.50%`` above ``10.00%``. Pass ``numeric_order``
    to sort numerically.
    """
    sort_key = (
        "try_divide(purchasers, users)" if numeric_order else "conv_rate_users_pct"
    )
    percent_sql = (
        f"CAST({_hundredths_sql('purchasers * 100', 'users')} * 0.01 AS STRING) || '%'"
    )
    return f"""
        SELECT *, {percent_sql} AS conv_rate_users_pct
        FROM (
            SELECT channel, sum(users) AS users, sum(purchasers) AS purchasers
            FROM $channel_funnel WHERE {_look_back_filter_sql("event_dt", RANKING_LOOK_BACK_DAYS)} GROUP BY ALL)
        ORDER BY {sort_key} DESC NULLS LAST, purchasers DESC, channel NULLS LAST LIMIT {top}"""


def lead_time_sql(match_missing: bool = True) -> str:
    """Build SQL for the mean and approximate median hours from first contact to enrolment, per brand and overall.

    First contacts are matched as in `funnelhouse.crm.first_contact`, with a null-safe join whose skewed partitions
    adaptive query execution can split. The median uses a bounded-size sketch and is always an observed lead time.
    """
    metrics_sql = f"""
        count(*) AS converted_leads,
        {_hundredths_sql("sum(CAST(wait AS DECIMAL(18, 0)))", "count(*) * 3600")} / 100 AS avg_hours_lead_to_inscricao,
        {_hundredths_sql("percentile_approx(wait, 0.5)", "3600")} / 100 AS median_hours_lead_to_inscricao"""
    explode_keys_sql = (
        "LATERAL VIEW posexplode(array(email_hash, phone_hash)) keys AS kind, contact"
    )
    return f"""
        WITH first_touches AS (
            SELECT kind, contact, min(dt_lead) AS dt_lead FROM $leads {explode_keys_sql}
            WHERE {_look_back_filter_sql("dt_lead_dt", ENROLMENT_LOOK_BACK_DAYS + TOUCH_LOOK_BACK_DAYS)}
              AND ({match_missing} OR contact != '{EMPTY_HASH}')
            GROUP BY ALL
        ), applications AS (
            SELECT business_key, nvl(brand_name, '{UNKNOWN_BRAND}') AS brand_name, inscricao_ts, kind, contact
            FROM $enrolments {explode_keys_sql} WHERE {_look_back_filter_sql("inscricao_dt", ENROLMENT_LOOK_BACK_DAYS)}
        ), waits AS (
            SELECT brand_name, (unix_micros(inscricao_ts) - unix_micros(min(dt_lead))) DIV 1000000 AS wait
            FROM applications a JOIN first_touches t ON a.kind = t.kind AND a.contact <=> t.contact
            WHERE dt_lead <= inscricao_ts
            GROUP BY business_key, brand_name, inscricao_ts
        )
        SELECT brand_name, {metrics_sql} FROM waits GROUP BY brand_name
        UNION ALL SELECT '{ALL_BRANDS}', {metrics_sql} FROM waits"""


DEFINITIONS = {
    PAID_CHANNELS_VIEW: paid_channels_sql(),
    TOP_CHANNELS_VIEW: top_channels_sql(),
    LEAD_TIME_VIEW: lead_time_sql(),
}


def publish(warehouse: Warehouse, as_of: date | None = None) -> None:
    """Create or replace the views in the warehouse's catalog database. They persist for the catalog's lifetime."""
    location = Folder(warehouse.spark, f"{warehouse.root}/catalog").full_path()
    warehouse.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{warehouse.database}` LOCATION r'{location}'"
    )
    set_as_of(warehouse, as_of)
    for name, definition in DEFINITIONS.items():
        query = _render_sql(
            warehouse,
            definition,
            f"(SELECT as_of FROM `{warehouse.database}`.reporting_date)",
        )
        with limit_listing_tasks(warehouse.spark):
            warehouse.spark.sql(
                f"CREATE OR REPLACE VIEW {published_name(warehouse, name)} AS {query}"
            )


def published_name(warehouse: Warehouse, view: str) -> str:
    return f"`{warehouse.database}`.{view}"


def read_published(spark: SparkSession, warehouse: Warehouse, view: str) -> DataFrame:
    with limit_listing_tasks(spark):
        return spark.table(published_name(warehouse, view))


def set_as_of(warehouse: Warehouse, as_of: date | None) -> None:
    """Set the end date of the published views' look-back windows. If None, use the UTC date at query time."""
    as_of_sql = (
        f"DATE '{as_of}'"
        if as_of
        else "date_from_unix_date(CAST(unix_seconds(now()) DIV 86400 AS INT))"
    )
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW `{warehouse.database}`.reporting_date AS SELECT {as_of_sql} AS as_of"
    )


def create_temp_view(
    warehouse: Warehouse, name: str, as_of: date, definition: str | None = None
) -> DataFrame:
    """Create or replace a session-scoped temporary view with its own as-of date or ``definition``, and return it."""
    query = _render_sql(warehouse, definition or DEFINITIONS[name], f"DATE '{as_of}'")
    with limit_listing_tasks(warehouse.spark):
        warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
        return warehouse.spark.table(name)


def register_temp_views(warehouse: Warehouse, as_of: date) -> None:
    """Register the five tables and three views as temporary views under their unqualified names."""
    for table in warehouse.clean_tables():
        create_temp_view(warehouse, table, as_of, f"SELECT * FROM ${table}")
    for view in DEFINITIONS:
        create_temp_view(warehouse, view, as_of)


def store_views(warehouse: Warehouse, as_of: date) -> None:
    """Materialise the views for tools that read Parquet."""
    for name in DEFINITIONS:
        write_table(
            create_temp_view(warehouse, name, as_of), warehouse.delivery_path(name)
        )


def _render_sql(warehouse: Warehouse, definition: str, as_of: str) -> str:
    """Substitute the ``$as_of`` and table name placeholders in a view definition."""
    template = Template(definition)
    substitutions = {"as_of": as_of}
    for name, table in warehouse.clean_tables().items():
        if name in template.get_identifiers():
            table.keep_schema(date(1970, 1, 1))
            date_col = table.partition_column
            columns = (
                f"date({date_col}) AS {date_col}" if column == date_col else column
                for column in StructType.fromDDL(table.schema).names
            )
            substitutions[name] = (
                f"(SELECT {', '.join(columns)} FROM parquet.`{Folder(table.spark, table.path).full_path()}`)"
            )
    return template.safe_substitute(substitutions)
