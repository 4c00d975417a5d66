"""Generate a small edge-case dataset for every source table.

All data is synthetic, and much of the text is deliberately malformed. One hot key accounts for about a
third of each table, timestamps fall on and around every boundary, and rows are shuffled across files
so that streaming queries read them out of order and with every batch split.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date
from pathlib import Path

from tests.rows import (
    append_parquet_file,
    make_api_response,
    timestamp_at,
    make_profile,
)
from tidemill.sources.tables import SCHEMAS

MICROSECOND = 1e-6
TIME_BOUNDARIES = [0, 10, 600, 1800, 3600, 5400, 3 * 3600, 4 * 3600, 6 * 3600]
BOUNDARY_OFFSETS = [
    boundary + delta
    for boundary in TIME_BOUNDARIES
    for delta in (-MICROSECOND, 0, 0, MICROSECOND, 0.5, 1, 25)
]

HOT_CUSTOMER = 7
CUSTOMERS = [-3, 0, *range(1, 25), 2**63 - 1]

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
WORDS = [
    "sql",
    "SQL",
    "spark",
    "ml,",
    "caf\u00e9",
    "cafe\u0301",
    "a\tb",
    "a\u00a0b",
    "\uff5e",
    "\U0001f600",
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "   ",
    " sql",
    "sql  spark",
    "sql spark  ",
    "\ufeffsql",
    "sql \u2028",
    "12\tsql",
    "x" * 5000,
]
ACTIONS = ["view a", " view", "View", "cart b", "cart", "buy  c", "a buy", "", None]
CITIES = [
    "Ashby",
    "Ashby",
    "ashby",
    "Ashby ",
    "",
    None,
    "c" * 100,
    "c" * 101,
    "\U0001f600" * 100,
    12,
    True,
    [1],
]

MALFORMED_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "null",
    "42",
    '"ping"',
    "true",
    "timed out",
    "[1]",
    "[null]",
    "[{},2]",
    "[[]]",
]
SPARSE_DOCUMENTS = [
    "{}",
    "[]",
    " [ ] ",
    "[{},{}]",
    '{"rejected":"x","documents":1}',
    '{"a":{},"b":[],"c":[[],[null]]}',
]
NESTED_DOCUMENT = '{"a":' * 6 + '[[{"b":[1,{"c":2.5}]}]]' + "}" * 6


def write_edge_case_tables(output_dir: Path, num_files: int = 3, seed: int = 5) -> None:
    rng = random.Random(seed)
    tables = {
        "course_lines": [
            (n // 7, n % 7 + 1, _random_timestamp(rng), _random_text(rng))
            for n in range(200)
        ],
        "auction_lines": _with_duplicates(
            rng, [(_random_timestamp(rng), _random_bid(rng)) for _ in range(200)]
        ),
        "weblog_lines": _with_duplicates(
            rng, [(_random_timestamp(rng), _random_request(rng)) for _ in range(200)]
        ),
        "click_messages": _random_message_log(rng, "clicks", 300, _random_click),
        "txn_messages": _random_message_log(
            rng, "txns", 500, lambda rng: _random_json_payload(rng, _random_transaction)
        ),
        "profile_messages": _random_message_log(
            rng,
            "profiles",
            250,
            lambda rng: _random_json_payload(rng, _random_api_response),
        ),
        "txn_history": _with_duplicates(
            rng, [_random_history_row(rng, CUSTOMERS[:16]) for _ in range(120)]
        ),
        "history_appends": _with_duplicates(
            rng,
            [
                (*_random_history_row(rng, CUSTOMERS[10:22]), _random_timestamp(rng))
                for _ in range(40)
            ],
        ),
        "offset_commits": _with_duplicates(
            rng, [_random_commit(rng) for _ in range(60)]
        ),
    }
    tables["click_messages"] += _random_message_log(
        rng, "visits", 150, lambda rng: rng.choice(ACTIONS), shared="walks"
    )
    tables["txn_repairs"] = _with_duplicates(
        rng, [_random_repair(rng, tables["txn_messages"]) for _ in range(500)]
    )
    tables["offset_commits"] += [
        ("profile_loader", topic, 0, 30, timestamp_at(60))
        for topic in ("profiles", "shared")
    ]
    for name, rows in tables.items():
        rng.shuffle(rows)
        for file_index in range(num_files):
            append_parquet_file(
                output_dir / f"{name}.parquet",
                rows[file_index::num_files],
                SCHEMAS[name],
            )


def write_empty_tables(output_dir: Path) -> None:
    for name, schema in SCHEMAS.items():
        append_parquet_file(output_dir / f"{name}.parquet", [], schema)


def _typical_or_edge_case(rng, typical, *edge_cases, chance=0.8):
    return typical if rng.random() < chance else rng.choice(edge_cases)


def _random_timestamp(rng):
    return timestamp_at(rng.choice(BOUNDARY_OFFSETS))


def _random_customer_id(rng, customer_ids=CUSTOMERS):
    return _typical_or_edge_case(rng, HOT_CUSTOMER, *customer_ids, chance=1 / 3)


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 3)


def _random_text(rng):
    return _typical_or_edge_case(
        rng, " ".join(rng.choices(WORDS, k=rng.randint(1, 5))), *EDGE_CASE_TEXTS
    )


def _random_click(rng):
    return _typical_or_edge_case(
        rng, _random_text(rng), None, "sql\nspark", "sql \n", chance=0.9
    )


def _random_bid(rng):
    auction_id = _typical_or_edge_case(rng, str(rng.randint(1, 6)), "", "01")
    edge_case_amounts = ["", "-50", "1e9", "50.", ".5", "\u0669\u0669", "50\u2028"]
    amount = _typical_or_edge_case(
        rng, rng.choice(["9", "10", "10.0", "010"]), *edge_case_amounts
    )
    item = _typical_or_edge_case(
        rng, "lamp", "Lamp", "", "a,b", "(x)", 'say "hi"', *WORDS, chance=1 / 3
    )
    line = "~".join(
        [
            auction_id,
            amount,
            "1",
            rng.choice(WORDS),
            "",
            "1",
            "2",
            item,
            rng.choice(["7", ""]),
        ]
    )
    return _typical_or_edge_case(
        rng, line, "", "~", "~" * 9, "1~2~3", "~~~~~~~lamp", line + "~~x", chance=0.85
    )


def _random_request(rng):
    pages = ["/", "/", "/a", "/b", "/c", "/A"]
    page = _typical_or_edge_case(rng, rng.choice(pages), "/end", "", "a")
    referrer = _typical_or_edge_case(rng, rng.choice(pages), "/in", "", "x")
    status = rng.choice(["200", "404", "500", "-", "", "4040", "50", "404\u2028"])
    username = _typical_or_edge_case(rng, _random_username(rng) or "", "", "nobody")
    ip_address = _typical_or_edge_case(rng, "10.0.0.1", "", " ")
    line = ",".join(
        [
            username,
            ip_address,
            *"abcdefghi",
            "GET",
            page,
            "",
            '"x"',
            referrer,
            "",
            status,
        ]
    )
    return _typical_or_edge_case(
        rng, line, "", line + ",", line.partition(",")[2], chance=0.9
    )


def _random_message_log(rng, topic, num_messages, make_value, shared="shared"):
    offsets, rows = {}, []
    for _ in range(num_messages):
        topic_partition = _typical_or_edge_case(
            rng, topic, shared
        ), _typical_or_edge_case(rng, 0, 1, 2, 3, chance=0.4)
        offsets[topic_partition] = offsets.get(
            topic_partition, 2**32 * (topic_partition[1] == 1) - 9
        ) + _typical_or_edge_case(rng, 1, 2, 5, 2**18, chance=0.95)
        key = _typical_or_edge_case(
            rng,
            str(_random_customer_id(rng)),
            None,
            "",
            "07",
            "+7",
            " 7",
            "7.0",
            "crawler",
        )
        key_value = (
            rng.choice(rows)[-2:]
            if rows and rng.random() < 0.15
            else (key, make_value(rng))
        )
        rows.append(
            (
                *topic_partition,
                offsets[topic_partition] + 9,
                _random_timestamp(rng),
                *key_value,
            )
        )
    return rows


def _random_json_payload(rng, make_document):
    body = _typical_or_edge_case(
        rng, make_document(rng), [make_document(rng) for _ in range(rng.randint(1, 3))]
    )
    text = json.dumps(
        body,
        ensure_ascii=rng.random() < 0.5,
        indent=_typical_or_edge_case(rng, None, 1),
    )
    truncated = text[: rng.randrange(1, len(text))]
    payload = _typical_or_edge_case(rng, text, f"\n {text} ", truncated, text[:-1])
    return _typical_or_edge_case(
        rng, payload, *MALFORMED_PAYLOADS, *SPARSE_DOCUMENTS, NESTED_DOCUMENT
    )


def _drop_random_fields(rng, document):
    return {name: value for name, value in document.items() if rng.random() < 0.96}


def _random_transaction(rng):
    event_time = timestamp_at(
        rng.choice(TIME_BOUNDARIES) + rng.choice([-600, -0.1, 0, 30])
    ).strftime("%Y-%m-%d %H:%M:%S.%f")[:-5]
    invalid_timestamps = [
        "2024-02-30 10:00:00.0",
        "2024-01-31 25:00:00.0",
        "2024-01-31 18:00:61.0",
        "0000-01-01 00:00:00.0",
    ]
    document = {
        "custid": _typical_or_edge_case(
            rng,
            _random_customer_id(rng),
            None,
            "7",
            7.0,
            2**63,
            True,
            {"id": 7},
            [7],
            "",
            chance=0.9,
        ),
        "firstname": _typical_or_edge_case(
            rng, "Noor", "Zo\u00eb", None, "n" * 101, {"given": "Noor"}
        ),
        "city": rng.choice(CITIES),
        "transactamt": _typical_or_edge_case(
            rng, rng.randint(-40, 900) / 4, 0, 12, 1e7, None, "12", "NaN", False, [1]
        ),
        "createdt": _typical_or_edge_case(rng, "2021-03-04", None, 20210304),
        "updts": _typical_or_edge_case(
            rng,
            event_time,
            None,
            "",
            5,
            event_time[:-2],
            event_time + "0",
            event_time + "\n",
            *invalid_timestamps,
        ),
    }
    extra_fields = _typical_or_edge_case(
        rng,
        {},
        {"CUSTID": 1},
        {"note": None},
        {"promo": {"share": rng.choice([1, 1.0, True, "1"])}},
    )
    return _drop_random_fields(rng, document | extra_fields)


def _random_history_row(rng, customer_ids):
    amount = _typical_or_edge_case(
        rng, rng.randint(1, 200) / 4, None, math.nan, math.inf, -5.0
    )
    customer_id = _typical_or_edge_case(
        rng, _random_customer_id(rng, customer_ids), None, chance=0.95
    )
    return (
        _typical_or_edge_case(rng, rng.randint(1, 60), None),
        customer_id,
        amount,
        date(2023, 5, 1),
        None,
    )


def _random_username(rng):
    return _typical_or_edge_case(
        rng,
        "ada",
        None,
        "",
        "Ada",
        *WORDS[-2:],
        *(f"user{n}" for n in range(70)),
        chance=1 / 3,
    )


def _random_profile(rng):
    birth_date, age = rng.choice(
        [
            ("1990-06-15", 33),
            ("1984-02-05", 39),
            ("1984-02-01", 40),
            ("1988-02-29", 35),
            ("1970-01-01", 60),
        ]
        + [
            ("1990-02-30", 33),
            ("1990-6-15", 33),
            ("2030-01-01", 26),
            ("1998-06-15", 25),
            ("1990-06-15", None),
        ]
    )
    edge_case_coordinates = ["-10", "90", "-0.0", "180.1", "1e1", "", 5.5, None]
    coordinates = [
        _typical_or_edge_case(
            rng, f"{rng.uniform(-30, 30):.1f}", *edge_case_coordinates
        )
        for _ in range(2)
    ]
    email = _typical_or_edge_case(
        rng,
        f"m{rng.randint(1, 400)}@mail.example",
        " M1@MAIL.example ",
        "",
        " ",
        None,
        "5550100",
    )
    edge_case_phones = ["555-0100", "(000) 0-0", "()", "+1 (20) 3-4.5", None, 5550100]
    phone = _typical_or_edge_case(
        rng, f"(555) {rng.randint(1, 400):04d}", *edge_case_phones
    )
    birth_date += _typical_or_edge_case(rng, "T08:30:00.000Z", "")
    profile = make_profile(
        _random_username(rng),
        age,
        birth_date,
        place=coordinates,
        email=email,
        cell=phone,
    )
    profile["location"] |= {
        "country": rng.choice(["Norland", "norland", None]),
        "state": rng.choice(["Vale", None]),
    }
    wrong_type_overrides = [
        {"dob": {"age": "33"}},
        {"dob": {"age": 33.0}},
        {"login": "ada"},
        {"name": []},
    ]
    wrong_type_overrides.append({"location": {"coordinates": ""}})
    return _typical_or_edge_case(
        rng,
        _drop_random_fields(rng, profile),
        None,
        {},
        5,
        *(profile | override for override in wrong_type_overrides),
        chance=0.93,
    )


def _random_api_response(rng):
    response = make_api_response(
        *(_random_profile(rng) for _ in range(rng.randint(0, 3))),
        page=_typical_or_edge_case(rng, 1, 2, None),
    )
    wrong_type_overrides = [
        {"results": "none"},
        {"results": {}},
        {"info": []},
        {"info": {"page": "1"}},
        {"results": None},
    ]
    return _drop_random_fields(
        rng,
        response | _typical_or_edge_case(rng, {}, *wrong_type_overrides, chance=0.92),
    )


def _random_repair(rng, messages):
    message_id = _typical_or_edge_case(
        rng, rng.choice(messages)[:3], ("gone", 0, 1), chance=0.95
    )
    return (
        *message_id,
        timestamp_at(rng.choice([0, 60])),
        _random_json_payload(rng, _random_transaction),
    )


def _random_commit(rng):
    consumer_group, topic = rng.choice(
        [("click_counter", "clicks"), ("txn_loader", "txns"), ("mirror", "txns")]
    )
    partition = rng.randint(0, 2)
    offset = _typical_or_edge_case(
        rng, 2**32 * (partition == 1) + rng.randint(0, 40), 0, 2**40
    )
    return (
        consumer_group,
        _typical_or_edge_case(rng, topic, "shared", "gone"),
        partition,
        offset,
        timestamp_at(rng.choice([0, 60, 10**9])),
    )
