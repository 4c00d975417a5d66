"""Edge-case tests for column expressions. The malformed JSON and phone numbers are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.rows import timestamp_at, make_df, collect_tuples
from tidemill.functions import contacts, documents, text, times

X = "x"


def assert_function_results(
    spark, column_fn, expected: dict, data_type: str = "string"
):
    df = make_df(spark, list(enumerate(expected)), f"place int, {X} {data_type}")
    results = dict(collect_tuples(df.select("place", column_fn(F.col(X)))))
    assert {value: results[index] for index, value in enumerate(expected)} == expected


def test_tokens_keeps_only_leading_and_inner_empty_strings(spark):
    cases = {
        "a b": ["a", "b"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a b  ": ["a", "b"],
        "a \n": ["a", "\n"],
    }
    assert_function_results(
        spark, text.tokens, cases | {"": [""], "   ": [], None: None}
    )


@pytest.mark.parametrize("delimiter", ["~", "|", ".", "\\"])
def test_split_delimited_treats_delimiter_as_literal(spark, delimiter):
    line = delimiter.join(["ab", "", "c", "", ""])
    assert_function_results(
        spark,
        lambda column: text.split_delimited(column, delimiter),
        {line: ["ab", "", "c"]},
    )


def test_split_delimited_rejects_multi_character_delimiter(spark):
    with pytest.raises(ValueError, match="one character"):
        text.split_delimited(F.col(X), "::")


def test_words_drops_empty_strings(spark):
    assert_function_results(
        spark, text.words, {" a  B\tc ": ["a", "B\tc"], "": [], None: None}
    )


def test_plain_decimal_parses_only_plain_notation(spark):
    invalid_cases = dict.fromkeys(
        ["", "1.", ".5", "+1", "1e2", " 1", "1\n", "NaN", "\u0661"]
    )
    assert_function_results(
        spark, text.plain_decimal, {"007": 7.0, "-1.50": -1.5} | invalid_cases
    )


def test_floor_time_aligns_to_interval_including_before_epoch(spark):
    def floor_to_interval(micros):
        return F.unix_seconds(times.floor_time(F.timestamp_micros(micros), 10))

    assert_function_results(
        spark,
        floor_to_interval,
        {0: 0, 9_999_999: 0, 10_000_000: 10, -1: -10},
        "bigint",
    )


def test_dates_are_extracted_in_utc(spark):
    assert_function_results(
        spark,
        times.utc_date,
        {
            timestamp_at(6 * 3600 - 1): date(2024, 1, 31),
            timestamp_at(6 * 3600): date(2024, 2, 1),
        },
        "timestamp",
    )


def test_event_time_requires_valid_timestamp_in_exact_format(spark):
    out_of_range = [
        "2024-02-30 18:00:00.0",
        "2024-01-31 24:00:00.0",
        "2024-01-31 18:00:60.0",
        "0000-01-01 00:00:00.0",
    ]
    malformed = [
        "2024-01-31 18:00:00",
        "2024-01-31 18:00:00.00",
        "2024-01-31T18:00:00.0",
        "2024-1-31 18:00:00.0",
    ]
    assert_function_results(
        spark,
        times.event_time,
        {"2024-01-31 18:00:01.5": 1.5} | dict.fromkeys(out_of_range + malformed),
    )


def test_leading_date_parses_only_valid_birth_dates(spark):
    invalid_cases = dict.fromkeys(["junk", "1990-02-30T00", "1990-6-15", "1990", None])
    assert_function_results(
        spark,
        times.leading_date,
        {"1990-06-15T23:30:00.000Z": date(1990, 6, 15)} | invalid_cases,
    )


def test_approximate_and_calendar_age_differ_just_before_birthday(spark):
    def compute_ages(birth_date):
        today = F.lit(date(2024, 2, 1))
        return F.array(
            times.approximate_age(birth_date, today),
            times.calendar_age(birth_date, today),
        )

    assert_function_results(
        spark,
        compute_ages,
        {
            date(1984, 2, 5): [40, 39],
            date(1984, 2, 1): [40, 40],
            date(2024, 6, 1): [0, 0],
        },
        "date",
    )


def test_normalizes_phone_numbers_and_emails(spark):
    assert_function_results(
        spark,
        contacts.phone_number,
        {"+1 (20) 3-4.5": "+12034.5", "1\u00a02": "1\u00a02", None: None},
    )
    assert_function_results(
        spark, contacts.phone_key, {"(00) 0-0": None, "()": None, "+00": "+00"}
    )
    assert_function_results(
        spark,
        contacts.email_key,
        {" A\u00c9@X.example ": "a\u00c9@x.example", "  ": None},
    )


def test_malformed_reason_classifies_payloads(spark):
    payloads_by_reason = {
        None: [
            '{"n": 1}',
            "{}",
            "[]",
            ' [{"n": null}, {"other": [1]}]\n',
            '{"rejected": "x"}',
        ],
        "empty": [None, "", " \t\r\n"],
        "not_json": [
            '{"n": 1',
            '[{"n": 1}',
            "timed out",
            "502 Bad Gateway",
            "{'n': 1}",
            '{"n": NaN}',
        ],
        "not_object": ["null", "42", '"x"', "[null]", "[{}, 1]", "[[]]"],
        "wrong_type": ['{"n": "1"}', '{"n": 1.0}', '[{}, {"n": 9223372036854775808}]'],
    }
    expected = {
        payload: reason
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    }
    assert_function_results(
        spark,
        lambda column: documents.malformed_reason(column, "struct<n bigint>"),
        expected,
    )


def test_json_kind_classifies_value_types(spark):
    numeric_cases = {
        "1": "integer",
        "-9223372036854775808": "integer",
        "9223372036854775808": "fraction",
    }
    other_cases = {
        "1.0": "fraction",
        "1e2": "fraction",
        '"1"': "string",
        "true": "boolean",
        "null": "null",
    }
    assert_function_results(
        spark,
        lambda x: documents.json_kind(F.parse_json(x)),
        numeric_cases | other_cases | {"{}": "object", "[]": "list"},
    )
