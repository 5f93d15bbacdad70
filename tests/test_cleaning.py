"""The cleaning rules against hand-written results. The garbled values are made up for the tests."""

from datetime import date
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from funnelhouse.cleaning.crm import rejected_enrolments
from funnelhouse.cleaning.events import purchases, rejected_events, flatten_with_rejects
from funnelhouse.functions import contacts, numbers, text, times
from tests.compare import assert_rows
from tests.rows import at, enrolment, event, create_inputs, lead, event_param


def digest(value: str) -> str:
    return sha256(value.encode()).hexdigest()


@pytest.fixture
def check(spark):
    """Return a helper asserting that a string column transform maps each key of ``cases`` to its value."""

    def assert_cases(transform, cases: dict) -> None:
        result = transform(F.col("raw"))
        columns = result if isinstance(result, dict) else {"result": result}
        df = spark.createDataFrame([(raw,) for raw in cases], "raw string").withColumns(
            columns
        )
        assert_rows(
            df,
            [
                (raw, *expected) if isinstance(expected, tuple) else (raw, expected)
                for raw, expected in cases.items()
            ],
        )

    return assert_cases


def test_name_columns(check):
    check(
        contacts.name_columns,
        {
            None: (None, None, None, None),
            " \t\xa0": ("", "", None, None),
            "ana": ("ana", "Ana", "ana", "ana"),
            "ÉLA-LU D'ORV": ("ÉLA-LU D'ORV", "Éla-Lu D'orv", "ÉLA-LU", "D'ORV"),
            "\xa0joão \t\n souza/lima\n": (
                "joão \t\n souza/lima",
                "João Souza/Lima",
                "joão",
                "souza/lima",
            ),
            "ana\xa0lima": ("ana\xa0lima", "Ana\xa0lima", "ana\xa0lima", "ana\xa0lima"),
            "ana\x0blima": ("ana\x0blima", "Ana\x0blima", "ana\x0blima", "ana\x0blima"),
            "(x) a.b 2nd": ("(x) a.b 2nd", "(X) A.B 2nd", "(x)", "2nd"),
            "ÉVA 🎓": ("ÉVA 🎓", "Éva 🎓", "ÉVA", "🎓"),
        },
    )


def test_clean_brand_preserves_inner_whitespace(check):
    check(
        contacts.clean_brand,
        {
            None: None,
            " \t": None,
            " ALFA  sul\tnorte\x0bleste ": "Alfa  Sul\tNorte\x0bLeste",
        },
    )


def test_email_columns(check):
    check(
        contacts.email_columns,
        {
            None: (None, None, None, digest("")),
            " ": ("", "", False, digest("")),
            "\tA.B+c@Mail.Example\n": (
                "A.B+c@Mail.Example",
                "a.b+c@mail.example",
                True,
                digest("a.b+c@mail.example"),
            ),
            "é@mail.example": (
                "é@mail.example",
                "é@mail.example",
                False,
                digest("é@mail.example"),
            ),
            "a@mail.x": ("a@mail.x", "a@mail.x", False, digest("a@mail.x")),
        },
    )


def test_phone_columns(check):
    check(
        contacts.phone_columns,
        {
            None: (None, "", None, digest("")),
            "１１９": ("１１９", "", None, digest("")),
            " (11) 90000-0001 ": (
                "(11) 90000-0001",
                "11900000001",
                "+5511900000001",
                digest("11900000001"),
            ),
            "+55 11 3000-0001": (
                "+55 11 3000-0001",
                "551130000001",
                "+551130000001",
                digest("551130000001"),
            ),
            "55 3000-0001": (
                "55 3000-0001",
                "5530000001",
                "+555530000001",
                digest("5530000001"),
            ),
            "441130000001": (
                "441130000001",
                "441130000001",
                None,
                digest("441130000001"),
            ),
        },
    )


def test_parse_timestamp(check):
    invalid_inputs = [
        None,
        "",
        "2025",
        "10:00",
        "31/03/2025 10:00",
        "2025-02-30",
        "2025-03-31 24:00:00",
        "2025-03-31 10:00",
        "2025-03-31  10:00:00",
        "2025-03-31 10:00:60",
        "2025-03-31T10:00:00.1234567",
        "2025-03-31T10:00:00+14:01",
        "2025-03-31Z",
        "today",
    ]
    valid_cases = {
        "2025-03-31": at("2025-03-31"),
        " 2025-3-1 1:2:3\n": at("2025-03-01 01:02:03"),
        "2025-03-31T10:00:00.25Z": at("2025-03-31 10:00:00.250"),
        "2025-03-31 10:00:00 UTC": at("2025-03-31 10:00"),
        "2025-03-31T23:30:00-03": at("2025-04-01 02:30"),
        "2025-03-31T10:00:00+14:00": at("2025-03-30 20:00"),
        "1900-01-01": at("1900-01-01"),
    }
    check(times.parse_timestamp, valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_date(check):
    invalid_inputs = [
        None,
        "",
        "2025",
        "20250230",
        "2025031 ",
        " 20250331",
        "+2025033",
        "2025-03-31 ",
        "2025-03-31\n",
    ]
    check(
        times.parse_date,
        {"20240229": date(2024, 2, 29), "2025-3-1": date(2025, 3, 1)}
        | dict.fromkeys(invalid_inputs),
    )


def test_is_eight_digits(check):
    invalid_inputs = [
        "",
        "1234567",
        "123456789",
        "1234567 ",
        " 1234567",
        "-1234567",
        "123456.7",
        "1234567\n",
        "１２34",
    ]
    check(
        text.is_eight_digits,
        {"00000000": True, "99999999": True} | dict.fromkeys(invalid_inputs, False),
    )


def test_format_percent_rounds_half_up(spark):
    cases = [
        (1, 32, "3.13%"),
        (19, 200, "9.50%"),
        (0, 5, "0.00%"),
        (25, 2, "1250.00%"),
        (3, 0, None),
    ]
    df = spark.createDataFrame([case[:2] for case in cases], "part long, whole long")
    assert_rows(
        df.withColumn("text", numbers.format_percent(F.col("part"), F.col("whole"))),
        cases,
    )


def test_lead_key_ignores_case_whitespace_and_punctuation(spark, tmp_path):
    leads = [
        lead("2025-03-01 23:59:59", "a@mail.example", "(11) 3000-0001", "ana lima"),
        lead("1969-12-31 23:59:59", " A@MAIL.example", "1130000001", " ANA  LIMA"),
        lead("2025-03-02", name=None),
        lead(None),
    ]
    expected_key = digest("Ana Lima|a@mail.example|1130000001")
    assert_rows(
        create_inputs(spark, tmp_path, crm_leads=leads)
        .leads()
        .select("lead_sk", "dt_lead_dt"),
        [
            (expected_key, date(2025, 3, 1)),
            (expected_key, date(1969, 12, 31)),
            (digest("||"), date(2025, 3, 2)),
        ],
    )


def test_enrolments_are_either_cleaned_or_rejected(spark, tmp_path):
    rows = [
        enrolment(1, "2025-03-01", cpf="1.2"),
        enrolment(2, None),
        enrolment(3, "01/03/2025"),
    ]
    inputs = create_inputs(spark, tmp_path, crm_enrolments=rows)
    assert_rows(
        inputs.enrolments().select("business_key", "cpf_hash"), [("1", digest("1.2"))]
    )
    rejected = rejected_enrolments(inputs.raw_enrolments()).select(
        "businesskey", "reason"
    )
    assert_rows(rejected, [(2, "missing_time"), (3, "unreadable_time")])


def test_first_event_param_per_key_is_used_even_if_null(spark, tmp_path):
    def make_purchase(visitor_id, *params, channel=None):
        return event(
            "purchase",
            "2025-03-01",
            visitor_id,
            channel,
            event_params=[event_param(*param) for param in params],
        )

    rows = [
        make_purchase(
            "fallback",
            ("source", "mail"),
            ("source", "later"),
            ("value", 7),
            ("transaction_id", ""),
        ),
        make_purchase(
            "origin",
            ("source", "mail"),
            ("value", {"int_value": 1, "double_value": 2.5}),
            channel="/cpc",
        ),
        make_purchase(
            "no value",
            ("source", None),
            ("source", "later"),
            ("value", {"float_value": 1.5}),
        ),
        make_purchase(
            "wrong type", ("Source", "mail"), ("value", "7"), ("transaction_id", 12)
        ),
    ]
    events = create_inputs(spark, tmp_path, ga_events=rows).events()
    assert_rows(
        events.select("user_pseudo_id", "source", "value"),
        [
            ("fallback", "mail", 7.0),
            ("origin", "", 2.5),
            ("no value", None, None),
            ("wrong type", None, None),
        ],
    )
    assert_rows(purchases(events).select("user_pseudo_id"), [("fallback",)])


def test_only_final_shards_are_loaded_or_quarantined(spark, tmp_path):
    rows = [
        event("scroll", "2025-03-01", table_suffix=shard, event_date=day)
        for shard in ("20250301", "intraday_20250301")
        for day in ("20250301", "20250230", None)
    ]
    inputs = create_inputs(spark, tmp_path, ga_events=rows)
    assert inputs.events().count() == 1
    assert_rows(
        rejected_events(flatten_with_rejects(inputs.export())).select("reason"),
        [("missing_date",), ("unreadable_date",)],
    )
