"""Builders for raw rows and input folders. All names, addresses and numbers in the tests are synthetic."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from funnelhouse.inputs import Inputs

_TEXT = pa.string()
_VALUE = pa.struct(
    {
        "string_value": _TEXT,
        "int_value": pa.int64(),
        "float_value": pa.float64(),
        "double_value": pa.float64(),
    }
)
_CONTACT_FIELDS = dict.fromkeys(("nome", "email", "celular"), _TEXT)
_APPLICATION_COLUMNS = (
    "cpf",
    "dsmarca",
    "idmarca",
    "dsmodalidade",
    "periodocaptacao",
    "uf",
    "municipio",
    "datainscricao",
)

SCHEMAS = {
    "crm_enrolments": pa.schema(
        {
            "businesskey": pa.int64(),
            **_CONTACT_FIELDS,
            **dict.fromkeys(_APPLICATION_COLUMNS, _TEXT),
        }
    ),
    "crm_leads": pa.schema({**_CONTACT_FIELDS, "dt_lead": pa.timestamp("us", "UTC")}),
    "ga_events": pa.schema(
        {
            "table_suffix": _TEXT,
            "event_date": _TEXT,
            "event_timestamp": pa.int64(),
            "event_name": _TEXT,
            "user_pseudo_id": _TEXT,
            "user_id": _TEXT,
            "traffic_source": pa.struct(
                dict.fromkeys(("source", "medium", "name"), _TEXT)
            ),
            "event_params": pa.list_(pa.struct({"key": _TEXT, "value": _VALUE})),
        }
    ),
}

# Tables without a previous-day snapshot.
SINGLE_TABLE_SCHEMAS = {
    "ad_spend": pa.schema(
        {"ad_id": pa.int64(), "spend_date": pa.date32(), "cost": pa.float64()}
        | dict.fromkeys(("source", "medium", "campaign", "currency"), _TEXT)
    ),
    "erasure_requests": pa.schema(
        {
            "request_id": pa.int64(),
            "email": _TEXT,
            "celular": _TEXT,
            "requested_at": pa.timestamp("us", "UTC"),
        }
    ),
}


def at(timestamp: str | datetime) -> datetime:
    """Parse an ISO string or return a datetime unchanged. Tests use naive UTC to match query results."""
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def event_param(key: str | None, value: str | int | float | dict | None) -> dict:
    field = {str: "string_value", int: "int_value", float: "double_value"}.get(
        type(value)
    )
    return {"key": key, "value": {field: value} if field else value}


def event(
    name: str,
    timestamp: str | datetime,
    visitor_id="v",
    channel: str | None = "google/cpc",
    order=None,
    **overrides,
) -> dict:
    """Build a raw event in the final shard for its date; ``overrides`` replaces column values."""
    source, medium = channel.split("/") if channel else (None, None)
    return {
        "table_suffix": f"{at(timestamp):%Y%m%d}",
        "event_date": f"{at(timestamp):%Y%m%d}",
        "event_timestamp": (at(timestamp) - datetime(1970, 1, 1))
        // timedelta(microseconds=1),
        "event_name": name,
        "user_pseudo_id": visitor_id,
        "traffic_source": {"source": source, "medium": medium},
        "event_params": [] if order is None else [event_param("transaction_id", order)],
    } | overrides


def lead(
    timestamp: str | datetime | None, email=None, phone=None, name="Ana Lima"
) -> dict:
    return {
        "nome": name,
        "email": email,
        "celular": phone,
        "dt_lead": timestamp and at(timestamp).replace(tzinfo=UTC),
    }


def enrolment(
    business_key: int | None,
    timestamp: str | None,
    email=None,
    phone=None,
    name="Ana Lima",
    brand="Alfa",
    **overrides,
) -> dict:
    contact = {"nome": name, "email": email, "celular": phone}
    return (
        {"businesskey": business_key, "dsmarca": brand, "datainscricao": timestamp}
        | contact
        | overrides
    )


def ad_spend_row(
    day: date | None,
    channel: str | None,
    cost: float | None,
    currency: str | None = "BRL",
    **overrides,
) -> dict:
    source, medium = channel.split("/") if channel else (None, None)
    return {
        "ad_id": 1,
        "spend_date": day,
        "source": source,
        "medium": medium,
        "cost": cost,
        "currency": currency,
    } | overrides


def erasure_request(timestamp: str | datetime | None, email=None, phone=None) -> dict:
    return {
        "request_id": 1,
        "email": email,
        "celular": phone,
        "requested_at": timestamp and at(timestamp).replace(tzinfo=UTC),
    }


def write_parquet_file(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, (SCHEMAS | SINGLE_TABLE_SCHEMAS)[table_name.removesuffix("_prev")]
        ),
        path,
    )


def write_inputs(folder: Path, **rows: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Tables omitted from ``rows`` are empty."""
    for table_name in (
        *SCHEMAS,
        *(f"{name}_prev" for name in SCHEMAS),
        *SINGLE_TABLE_SCHEMAS,
    ):
        write_parquet_file(
            folder / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(folder)


def create_inputs(spark, folder: Path, **rows: list[dict]) -> Inputs:
    return Inputs(spark, write_inputs(folder, **rows))
