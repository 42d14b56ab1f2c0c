"""Generate small random input tables dense in edge cases and boundary values. All data is synthetic."""

import random
from datetime import date, datetime, time, timedelta

from holdfast.columns import (
    COUNT_COLUMNS,
    CURRENT_METRIC_COLUMNS,
    EVENT_TYPES,
    METRIC_COLUMNS,
    PLAN_COLUMNS,
)

ACCOUNT_IDS = [-(2**63), 2**63 - 1, 2**40 + 3, *range(-20, 70)]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "nan",
    "-na-",
    "NA",
    "Asia",
    "a,b",
    'say "hi"',
    "two\nlines",
    "it's `${x}` \\N",
    "日本",
]
CHANNELS = ["web", "appstore1", "appstore2"] * 6 + ["Web", "web ", *EDGE_CASE_STRINGS]
COUNTRIES = ["US", "CA", "GB", "JP", "BR"] * 3 + [
    "us",
    " DE",
    " fr\t",
    *EDGE_CASE_STRINGS,
]
LABELS = ["t", "f", "f", "f"] * 8 + [
    "TRUE ",
    "\tF",
    "1",
    "0",
    "Yes",
    "no",
    "maybe",
    "",
    "1.0",
    None,
]
PLANS = ["basic", "plus", "premium"]

_MIDNIGHT_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
]
_GAP_DAYS = [-40, -3, 0, 0, 0, 0, 1, 7, 8, 14, 15, 31, 32, 70]
_TERM_DAYS = [-20, -1, 0, 7, 7, 29, 30, 30, 31, 31, 90]
_NEGATIVE_COUNTS = dict.fromkeys(COUNT_COLUMNS, -1.0)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    metric_ids = dict(
        zip(
            [*METRIC_COLUMNS[:8], "account_tenure", "like_per_post", "never_loaded"],
            range(3, 40, 2),
        )
    )
    return {
        "accounts": [
            (
                account_id,
                rng.choice(CHANNELS),
                rng.choice(COUNTRIES),
                _randomly_null(rng, _random_date(rng, date(1900, 1, 1), 46_000)),
            )
            for account_id in ACCOUNT_IDS
            if rng.random() < 0.9
        ],
        "subscriptions": [
            term
            for account_id in ACCOUNT_IDS
            for term in _random_subscription_terms(rng, account_id)
        ],
        "account_events": _with_duplicates(
            rng, [_random_event(rng) for _ in range(6_000)]
        ),
        "event_types": [
            (2**33 + index, name)
            for index, name in enumerate([*reversed(EVENT_TYPES), "Like"])
        ],
        "metric_names": [(metric_id, name) for name, metric_id in metric_ids.items()],
        "metric_values": _random_metric_values(
            rng, [*list(metric_ids.values())[:-1], 24]
        ),
        "observations": [
            (*key, label)
            for key in _random_keys(rng, 500)
            for label in _random_labels(rng)
        ],
        "training_export": _with_duplicates(
            rng, [_random_training_row(rng, *key) for key in _random_keys(rng, 400)]
        ),
        "churn_history": [
            {**_random_customer(rng, *key), "is_churn": label}
            for key in _random_keys(rng, 300)
            for label in _random_labels(rng)
        ],
        "current_customers": [
            {
                **_random_customer(rng, account_id, date(2020, 5, 10)),
                **rng.choice([{}, {}, {"channel": "new"}, _NEGATIVE_COUNTS]),
            }
            for account_id in ACCOUNT_IDS
        ],
        "risk_scores": _with_duplicates(rng, _random_risk_scores(rng)),
    }


def _random_date(rng: random.Random, start_date: date, num_days: int) -> date:
    return start_date + timedelta(rng.randrange(num_days))


def _randomly_null(
    rng: random.Random, value: object, null_probability: float = 0.05
) -> object:
    return None if rng.random() < null_probability else value


def _with_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 4)


def _random_keys(rng: random.Random, count: int) -> list[tuple[int, date]]:
    days = [
        date(2020, 2, 9) + timedelta(offset)
        for offset in (0, 1, 7, 30, 31, 61, 62, 63, 90, 91)
    ]
    unique_date_key = (0, date(2020, 3, 3))
    return [
        unique_date_key,
        *rng.sample(
            [(account_id, day) for account_id in ACCOUNT_IDS for day in days], count
        ),
    ]


def _random_labels(rng: random.Random) -> list[bool]:
    return [True, False] if rng.random() < 0.03 else [rng.random() < 0.2]


def _random_subscription_terms(rng: random.Random, account_id: int) -> list[tuple]:
    terms = []
    start = rng.choice(
        [
            date(2019, 10, 31),
            date(2020, 1, 30),
            date(2020, 3, 1),
            _random_date(rng, date(2019, 9, 1), 250),
        ]
    )
    for _ in range(rng.randrange(12)):
        end = start + timedelta(rng.choice(_TERM_DAYS))
        term = (
            account_id,
            start,
            _randomly_null(rng, end),
            rng.choice([10.0, 10.0, 20.0, 9.5, 0.0, -5.0, None]),
        )
        terms += [term] * rng.choice([1, 1, 1, 2])
        start = rng.choice([start, *[end + timedelta(rng.choice(_GAP_DAYS))] * 9])
    return terms


def _random_event(rng: random.Random) -> tuple:
    day = _random_date(rng, date(2019, 12, 20), 175) + timedelta(
        rng.choice([0] * 40 + [-366, 366])
    )
    event_time = datetime.combine(day, time()) + rng.choice(
        [*_MIDNIGHT_OFFSETS, timedelta(seconds=rng.randrange(86_400))]
    )
    account_id = rng.choice(
        [5, rng.choice(ACCOUNT_IDS[:60]), ACCOUNT_IDS[int(85 * rng.random() ** 6)]]
    )
    event_type_id = _randomly_null(
        rng, 2**33 + rng.choice([0, 1, 5, 6, 7] * 6 + list(range(10)))
    )
    return (
        account_id,
        event_time,
        event_type_id,
        day + timedelta(rng.choice([-1, 0, 0, 0, 1, 6, 7, 40])),
    )


def _random_metric_values(rng: random.Random, metric_ids: list[int]) -> list[tuple]:
    sundays = [datetime(2020, 2, 2) + timedelta(weeks=week) for week in range(15)]
    timestamps = [
        *sundays,
        *(sunday + timedelta(days=3) for sunday in sundays[4:9]),
        sundays[9] + timedelta(hours=6),
    ]
    return [
        (
            account_id,
            timestamp,
            metric_id,
            rng.choice([-1.0, 0.0, 1.0, 13.5, 14.0, 15.0, 200.0]),
        )
        for account_id in ACCOUNT_IDS[:70]
        for timestamp in timestamps
        for metric_id in metric_ids
        if rng.random() < (0.05 if account_id % 3 == 0 else 0.7)
    ]


def _random_training_row(
    rng: random.Random, account_id: int, observation_date: date
) -> dict:
    max_count = rng.choice([0, 3, 3, 50])
    is_extreme = observation_date == date(2020, 5, 9) and account_id < -17
    nullable_fields = {
        "customer_age": rng.randrange(13, 90),
        "current_plan": rng.choice(PLANS),
        "current_mrr": rng.choice([9.5, 20.0, 31.5]),
        "bill_period_months": rng.choice([1, 3, 6]),
        "discount": 0.1,
        "mrr_change": rng.choice([0.0, 0.0, -9.5, 15.0]),
        **{
            flag: rng.randrange(2)
            for flag in PLAN_COLUMNS
            if flag.startswith(("upgrade", "downsell"))
        },
    }
    return {
        "account_id": account_id,
        "observation_date": observation_date,
        "is_churn": rng.choice(LABELS),
        "channel": rng.choice(CHANNELS),
        "country": rng.choice(COUNTRIES),
        "account_tenure_days": rng.randrange(900),
        **{
            column: 2**31 - 1 if is_extreme else rng.randint(0, max_count)
            for column in COUNT_COLUMNS
        },
        **{
            column: _randomly_null(rng, value, 0.01)
            for column, value in nullable_fields.items()
        },
    }


def _random_customer(
    rng: random.Random, account_id: int, observation_date: date
) -> dict:
    activity = rng.gauss(0, 1.5)
    return {
        "account_id": account_id,
        "observation_date": observation_date,
        "channel": rng.choice(CHANNELS),
        "country": rng.choice(COUNTRIES),
        **{
            metric: round(rng.lognormvariate(0, 1), 1)
            for metric in CURRENT_METRIC_COLUMNS
        },
        **{
            column: float(int(rng.lognormvariate(activity, 0.4 * (index + 1))))
            for index, column in enumerate(COUNT_COLUMNS)
        },
        "customer_age": _randomly_null(rng, 40 + 5 * activity + rng.gauss(0, 4)),
        "account_tenure": rng.choice([-1.0, 0.0, 30.0, 400.0, 1000.0, 1000.5]),
        "post_per_message": 0.1,
        "newfriend_pcnt_chng": -rng.paretovariate(1.0),
        "days_since_newfriend": float(rng.random() < 0.02),
    }


def _random_risk_scores(rng: random.Random) -> list[tuple]:
    rows = []
    for key in _random_keys(rng, 120):
        risk, plan = rng.random(), (
            _randomly_null(rng, "plus"),
            _randomly_null(rng, 19.0),
            _randomly_null(rng, 0),
            1,
        )
        churned = int(rng.random() < risk / 2)
        models = {
            "smooth": (churned, risk),
            "Twin": (churned, risk / 2),
            "coarse": (churned, round(risk * 2) / 2),
            "flat": (churned, 0.5),
            "nobody left": (0, risk),
            "all/left": (1, risk),
        }
        rows += [
            (*key, label, *plan, name, probability)
            for name, (label, probability) in models.items()
        ]
    return rows
