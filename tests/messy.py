"""Generate small synthetic test tables with deliberately dirty data.

Values are drawn from small pools and timestamps from a coarse grid, so ties, duplicates, boundary values
and nulls are common. The data is skewed: one visitor and one email account for about a third of the rows.
"""

from datetime import datetime, timedelta
from random import Random

from tests.rows import (
    ad_spend_row,
    enrolment,
    erasure_request,
    event,
    lead,
    event_param,
)

NAMES = [
    None,
    "",
    "  ",
    "ana",
    " ANA  lima ",
    "Ana\tLima",
    "ana lima\n",
    "ÉLA-LU D'ORV",
    "José (filho) 🎓",
    "bia luz",
    "a.b/c_d",
    "Caio Dias",
    "Duda Reis",
    "long " * 900,
]
EMAILS = [
    None,
    "",
    "  ",
    "no-at-sign",
    " P1@Mail.Example\t",
    "p1@mail.exampl",
    "pé1@mail.example",
    "p🎓@mail.example",
    *[f"p{n}@mail.example" for n in range(40)],
    *["none@mail.example"] * 20,
]
PHONES = [
    None,
    "",
    "123",
    "１１９１２３４５６７８",
    "+55 11 90000-0001",
    "(55) 90000-0001",
    "551130000001",
    *[f"(11) 90000-{n:04}" for n in range(120)],
    *["00000000000"] * 60,
    *[None] * 120,
]
BRANDS = [
    None,
    " ",
    "alfa",
    " ALFA",
    "Alfa",
    "beta-sul",
    "Others",
    "unknown",
    "Écola  d'or",
]
TAX_NUMBERS = [
    None,
    "",
    "00000000000",
    "123",
    "123.456.789-01",
    *[f"123456789{n:02}" for n in range(30)],
]
TIME_FORMATS = [
    *["%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S.%f"] * 6,
    " %Y-%m-%d %H:%M:%S UTC\n",
    "%Y-%m-%dT%H:%M:%SZ",
    "%Y-%m-%dT%H:%M:%S-03:00",
    "%Y-%m-%d %H:%M:%S+14",
    "%Y-%m-%d",
    "%d/%m/%Y",
    "%Y",
    "1900-1-1 0:0:0",
    "",
]
EVENT_NAMES = [
    *["session_start"] * 5,
    *["purchase", "begin_checkout", "generate_lead"] * 2,
    "page_view",
    "Purchase",
]
VISITORS = [
    None,
    "",
    "V1",
    "é",
    "￮",
    "🎓",
    *[f"v{n}" for n in range(60)],
    *["hot"] * 30,
]
SOURCES = [None, "", "Google", "(direct)", "fb", "a/b", "a", "é > x", *["google"] * 6]
MEDIUMS = [None, "(none)", "(none)", "b/cpc", "CPC", *["cpc"] * 5]
ORDER_IDS = [None, "", "(not set)", 7, "007", *map(str, range(90))]
AMOUNTS = [
    None,
    0.0,
    -5.5,
    19.9,
    100,
    "12,5",
    {"float_value": 1.5},
    {"int_value": 2, "double_value": 3.0},
]

# Day offsets covering reload window and reporting period boundaries, plus dates 30 days apart.
WEB_DAYS = [0, 0, 1, 2, 3, 4, 5, 8, 9, 14, 30, 31, 33, 44, 60, 89, 90, -1]
CRM_DAYS = [*WEB_DAYS, 7, 23, 40, 91, 455, 456, -9000]


def _random_timestamp(random: Random, days_back: list[int]) -> datetime:
    minutes = random.choice([0, 30, 60, 75, 120, 720, 1410])
    jitter = random.choice([0, 0, 0, 1, -1])
    return datetime(2025, 3, 31) + timedelta(
        days=-random.choice(days_back), minutes=minutes, microseconds=jitter
    )


def _random_event(random: Random) -> dict:
    choice = random.choice
    timestamp = _random_timestamp(random, WEB_DAYS)
    day = timestamp - timedelta(hours=choice([0, 3]))
    shard_date = day + timedelta(days=choice([0] * 8 + [-1, 1, 4, 5]))
    value_pools = {
        "source": SOURCES,
        "medium": MEDIUMS,
        "utm_source": SOURCES,
        "utm_medium": MEDIUMS,
        "campaign": [None, "c"],
        "transaction_id": ORDER_IDS,
        "value": AMOUNTS,
        "currency": [None, "BRL", "brl", "USD"],
        "page_location": [None, "", "/a", "/a?b#c", "/b#c?d"],
    }
    params = [
        event_param(key, choice(pool))
        for key, pool in value_pools.items()
        for _ in range(choice([0, 1, 1, 1, 2, 3]))
    ]
    params += choice(
        [[], [], [None], [event_param(None, "x"), None], [event_param("Source", "🎓")]]
    )
    random.shuffle(params)
    traffic_source = {
        "source": choice(SOURCES),
        "medium": choice(MEDIUMS),
        "name": choice([None, "", "summer"]),
    }
    return event(
        choice(EVENT_NAMES),
        timestamp,
        choice(VISITORS),
        table_suffix=choice([*[""] * 18, "intraday_", "old_"]) + f"{shard_date:%Y%m%d}",
        event_date=choice(
            [
                *[f"{day:%Y%m%d}"] * 30,
                f"{day.year}-{day.month}-{day.day}",
                None,
                "20250230",
                "2025",
            ]
        ),
        user_id=choice([*[None] * 150, "", "v1", *[f"u{n}" for n in range(10)]]),
        traffic_source=choice([*[traffic_source] * 8, None, {}]),
        event_params=choice([*[params] * 12, None, []]),
    )


def _random_lead(random: Random) -> dict:
    timestamp = _random_timestamp(random, CRM_DAYS) if random.random() < 0.97 else None
    return lead(
        timestamp, random.choice(EMAILS), random.choice(PHONES), random.choice(NAMES)
    )


def _random_enrolment(random: Random) -> dict:
    choice = random.choice
    return enrolment(
        choice([*[None] * 10, *range(120)]),
        (
            _random_timestamp(random, CRM_DAYS).strftime(choice(TIME_FORMATS))
            if random.random() < 0.97
            else None
        ),
        choice(
            EMAILS[:30] + EMAILS[-10:] + [f"p{n}@mail.example" for n in range(40, 50)]
        ),
        choice(PHONES),
        choice(NAMES),
        choice(BRANDS),
        cpf=choice(TAX_NUMBERS),
        dsmodalidade=choice([None, "EAD", " ead ", ""]),
        periodocaptacao=choice([None, "2025.1", "2025.1 "]),
        uf=choice([None, "sp", "SP", "RJ"]),
    )


def _random_ad_spend(random: Random) -> dict:
    choice = random.choice
    cost = choice(
        [None, 0.0, -20.25, 0.1, 0.2, -0.3, 99.99, 1000.0, float("nan"), float("-inf")]
    )
    dimensions = {
        "source": choice([*SOURCES, "billboard"]),
        "medium": choice(MEDIUMS),
        "campaign": choice([None, "", "summer"]),
    }
    day = choice([None, *[_random_timestamp(random, WEB_DAYS).date()] * 9])
    return ad_spend_row(
        day, None, cost, choice([None, "BRL", "brl", "USD", "EUR"]), **dimensions
    )


def _random_erasure_request(random: Random) -> dict:
    requested_at = random.choice(
        [None, "2025-03-20", "2025-03-31 23:59:59", "2025-04-01"]
    )
    return erasure_request(requested_at, random.choice(EMAILS), random.choice(PHONES))


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate mostly overlapping current and previous-day GA and CRM snapshots, plus ad spend and erasure requests."""
    random, snapshots = Random(seed), {}
    table_specs = {
        "ga_events": (_random_event, 1500),
        "crm_leads": (_random_lead, 300),
        "crm_enrolments": (_random_enrolment, 200),
    }
    for name, (make_row, row_count) in table_specs.items():
        rows = [make_row(random) for _ in range(row_count)]
        for suffix in ("", "_prev"):
            snapshots[name + suffix] = random.sample(
                rows, row_count * 9 // 10
            ) + random.choices(rows, k=row_count // 10)
    spend_rows = [_random_ad_spend(random) for _ in range(200)]
    return snapshots | {
        "ad_spend": spend_rows + spend_rows[:20],
        "erasure_requests": [_random_erasure_request(random) for _ in range(6)] * 2,
    }
