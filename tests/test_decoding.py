"""Decoder tests using handwritten messages. All personal data and malformed messages are synthetic."""

import json
from datetime import date

from pyspark.sql import functions as F

from tests.rows import (
    make_api_response,
    timestamp_at,
    make_df,
    messages,
    make_profile,
    make_transaction,
    collect_tuples,
)
from tidemill.functions.documents import json_shape
from tidemill.operators import profiles, visitors, weblog
from tidemill.operators.clustering import assign_regions
from tidemill.operators.payloads import infer_schemas
from tidemill.operators.transactions import decode_transactions
from tidemill.plans.profiles import profile_raw_view
from tidemill.sources.tables import LINES_SCHEMA, read_table


def test_numeric_type_mismatch_nulls_only_affected_field(spark):
    messages_df = messages(
        spark,
        make_transaction("12", amount=5),
        [make_transaction(1, 7, "5"), make_transaction(2.0)],
        '{"custid": 3',
        [],
    )
    decoded_df = decode_transactions(messages_df, keep_malformed=True)
    assert collect_tuples(
        decoded_df, "msg_offset", "pos", "custid", "city", "transactamt", "malformed"
    ) == [
        (0, 0, None, "Ashby", 5.0, False),
        (1, 0, 1, "7", None, False),
        (1, 1, None, "Ashby", 1.0, False),
        (2, 0, None, None, None, True),
    ]


def test_profile_positions_are_sequential_across_documents_in_a_message(spark):
    responses = [
        make_api_response(make_profile("a"), make_profile("b"), page=4),
        {},
        {"results": [None, make_profile("c")]},
    ]
    messages_df = messages(
        spark,
        responses,
        make_api_response(make_profile("d"), make_profile("e", age="forty")),
    )
    actual = collect_tuples(
        profiles.decode_profiles(messages_df), "pos", "page", "custid"
    )
    assert actual == [(0, 4, "a"), (1, 4, "b"), (2, None, None), (3, None, "c")]


def test_curated_fields(spark):
    response = make_api_response(
        make_profile("plain", cell="+1 (20) 3-4.5"),
        make_profile(
            "near birthday", 39, "1984-02-05T00:00:00.000Z", place=("1", None)
        ),
        make_profile("no date", 30, "junk", cell=None),
        make_profile("too young", 25),
        make_profile("no age", None),
    )
    filtered_df = profiles.filter_by_age(
        profiles.decode_profiles(messages(spark, response))
    )
    assert collect_tuples(
        profiles.curate_profiles(filtered_df, F.lit(timestamp_at(6 * 3600))),
        "coordinates",
        "cellnumber",
        "dobdt",
        "ageflag",
    ) == [
        ("10.5,20.5", "+12034.5", date(1990, 6, 15), "valid"),
        (None, "0005550100", date(1984, 2, 5), "invalid"),
        ("10.5,20.5", None, None, "invalid"),
    ]


def test_unquoted_numbers_in_string_fields_are_preserved_verbatim(spark):
    cities = ["100000000.0", "1E+2", "-0", "12", "1e999"]
    messages_df = messages(
        spark,
        *(f'{{"city" : {city}, "transactamt": 1.50}}' for city in cities),
        '[{"city":2.50}]',
    )
    expected = [*((city, 1.5) for city in cities), ("2.50", None)]
    assert (
        collect_tuples(decode_transactions(messages_df), "city", "transactamt")
        == expected
    )

    embedded_json_profile = make_profile(
        "ada", place=("LAT", "LON"), email='{"cell": 1.50}'
    )
    payload = (
        json.dumps(make_api_response(embedded_json_profile))
        .replace('"LAT"', "0.0005")
        .replace('"LON"', "23.3510")
    )
    decoded_df = profiles.decode_profiles(messages(spark, payload))
    curated_df = profiles.curate_profiles(decoded_df, F.lit(timestamp_at(0)))
    assert collect_tuples(curated_df, "coordinates", "email") == [
        ("0.0005,23.3510", '{"cell": 1.50}')
    ]
    locations_df = visitors.parse_coordinates(
        profiles.build_profile_index(decoded_df, ["latitude", "longitude"])
    )
    assert visitors.aggregate_by_grid_cell(locations_df).count() == 2
    assert collect_tuples(
        assign_regions(locations_df, regions=8), "latitude", "longitude"
    ) == [(0.0005, 23.351)]


def test_json_shape_preserves_keys_types_and_malformed_input(spark):
    edge_case_payloads = [
        '{"a":1-2}',
        '{"a":01}',
        '{"a":1.}',
        '{"a":"\\x"}',
        '{"a":"\n"}',
        '{"a":"cut',
        '{"a":1e5}',
        f"[{2**63}]",
    ]
    messages_df = messages(
        spark,
        '{"k9: 1,": "x\\"y", "n": [-5, 0.25 ,true, null, ""]}',
        *edge_case_payloads,
    )
    shapes = [
        shape
        for (shape,) in collect_tuples(
            messages_df.select(json_shape(F.col("msg_value")))
        )
    ]
    assert shapes == [
        '{"k9: 1,": "11", "n": [11, 1.1 ,true, null, "11"]}',
        *edge_case_payloads,
    ]


def test_raw_view_does_not_filter_profiles(spark):
    messages_df = messages(
        spark,
        make_api_response(make_profile("a", age=20, gender="x"), {}),
        "broken",
        make_api_response(make_profile("b", age=1.5)),
    )
    raw_df = profiles.decode_raw_profiles(messages_df)
    expected_columns = "results res page cell first age email uscity latitude longitude country state timezone username"
    assert raw_df.columns == expected_columns.split()
    assert collect_tuples(
        raw_df.select(F.array_size("results"), "res.gender", "age", "username")
    ) == [
        (2, "x", 20, "a"),
        (2, None, None, None),
    ]


def test_raw_view_of_recorded_log_matches_json_loads(spark, stored_tables):
    data_dir = str(stored_tables / "sf0.01")
    messages_df = read_table(spark, data_dir, "profile_messages")
    expected = []
    for (value,) in collect_tuples(
        messages_df.filter(profiles.message_profiles().isNotNull()), "msg_value"
    ):
        payload = json.loads(value)
        for document in payload if isinstance(payload, list) else [payload]:
            for profile in document.get("results") or []:
                tz_offset = (
                    profile.get("location", {}).get("timezone", {}).get("offset")
                )
                expected.append(
                    (
                        profile["login"]["uuid"],
                        profile["login"]["username"],
                        tz_offset,
                        len(document["results"]),
                    )
                )
    raw_df = profile_raw_view(spark, data_dir)
    assert (
        collect_tuples(
            raw_df.select(
                "res.login.uuid", "username", "timezone.offset", F.array_size("results")
            )
        )
        == expected
    )


def test_schema_inference_widens_types_and_handles_deep_nesting(spark):
    nested_json = '{"d":' * 12 + "[1, 2.0]" + "}" * 12
    messages_df = messages(
        spark,
        {"a": 1, "b": 1, "c": 1, "n": None, "e": {}},
        [{"a": None, "b": 1.0}, {"c": "1"}],
        nested_json,
        [1],
    )
    expected = {
        "a": "bigint",
        "b": "double",
        "c": "string",
        "n": "string",
        ".".join("d" * 12) + "[]": "double",
    }
    assert dict(collect_tuples(infer_schemas(messages_df, by=[]))) == expected


def test_every_request_line_is_loaded_or_rejected_with_reason(spark):
    raw_lines = [",10.0.0.1" + "," * 16, "," * 17, "," * 18, ""]
    lines_df = make_df(
        spark, [(timestamp_at(0), line) for line in raw_lines], LINES_SCHEMA
    )
    assert collect_tuples(
        weblog.valid_requests(lines_df), "username", "ip", "statuscd"
    ) == [(None, "10.0.0.1", None)]
    assert collect_tuples(weblog.rejected_lines(lines_df), "reason") == [
        ("no_ip",),
        ("wrong_width",),
        ("wrong_width",),
    ]
