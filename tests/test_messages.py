"""Tests for strict message decoding and the round trip through a topic."""

import json
import re
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.support import at, make_df, message, make_payload, collect_sorted_rows
from tillwatch.operators.messages import (
    PAYLOAD_FIELDS,
    decode_messages,
    format_result_lines,
)
from tillwatch.queries import ingest
from tillwatch.schemas import TRANSACTION_EVENTS
from tillwatch.sources.topics import from_kafka_records, parse_kafka_address


def make_payload_with_field(field_json: str) -> str:
    return f"{make_payload()[:-1]}, {field_json}}}"


VALID = ("valid", None)
MALFORMED = ("malformed", None)

# Synthetic payloads, many of them deliberately corrupted.
CASES = [
    (make_payload(), VALID),
    (f" \n{make_payload()}\t", VALID),
    (make_payload(V1="1.5", V2=" -2e3 ", V3="+.5", V4="7.", Amount=0), VALID),
    (make_payload(Amount=-0.0), VALID),
    (
        make_payload(
            memo='"}] +INF \\ -INF' * 20_000, nested={"Amount": -1}, seal="wax"
        ),
        VALID,
    ),
    (
        make_payload_with_field('"extra": NaN, "more": [-Infinity, Infinity, 1e+5]'),
        VALID,
    ),
    (make_payload_with_field(f'"V5": 0.{"3" * 2000}'), VALID),
    (make_payload(V1=None)[:-1] + ', "V\\u0031": 4}', VALID),
    (make_payload(Amount=-0.01), ("negative_amount", None)),
    (make_payload(Amount=-1, Time=None), ("bad_field", "Time")),
    (make_payload_with_field('"V2": null'), ("bad_field", "V2")),
    (make_payload().replace("Amount", "amount"), ("bad_field", "Amount")),
    (f'{{"features": {make_payload()}}}', ("bad_field", "V1")),
    ("{}", ("bad_field", "V1")),
    *[
        (make_payload_with_field(f'"V7": {text}'), ("bad_field", "V7"))
        for text in [
            "NaN",
            "-Infinity",
            "1e999",
            "true",
            "[1]",
            '{"x": 1}',
            '""',
            '"NaN"',
            '"1,5"',
            '"1.5f"',
            '"0x1p3"',
        ]
    ],
    *[
        (text, MALFORMED)
        for text in [
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "[]",
            "{",
            f"[{make_payload()}]",
        ]
    ],
    *[
        (make_payload() + suffix, MALFORMED)
        for suffix in [
            "x",
            "}",
            ",",
            "]}",
            make_payload(),
            f",{make_payload()}",
            '],"items":[1,{}',
        ]
    ],
    *[
        (make_payload_with_field(text), MALFORMED)
        for text in ['"a": 01', '"a": +INF', '"a": +Infinity']
    ],
    *[
        (make_payload_with_field(text), MALFORMED)
        for text in ['"V1": "\\q', '"a": "\t"', ""]
    ],
    (make_payload().replace('"', "'"), MALFORMED),
    (make_payload()[:-9], MALFORMED),
]


def test_decode_status_for_edge_case_messages(spark):
    messages_df = make_df(
        spark,
        TRANSACTION_EVENTS,
        [message(offset, payload) for offset, (payload, _) in enumerate(CASES)],
    )
    decoded = collect_sorted_rows(
        decode_messages(messages_df.repartition(2)), "msg_offset", "status", "bad_field"
    )
    assert decoded == [
        (offset, *expected) for offset, (_, expected) in enumerate(CASES)
    ]


def expected_status(payload: str) -> tuple[str, str | None]:
    try:
        record = json.loads(payload, parse_int=float)
    except ValueError:
        return MALFORMED
    if not isinstance(record, dict):
        return MALFORMED
    for name in PAYLOAD_FIELDS:
        value = record.get(name)
        if isinstance(value, str) and re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", value
        ):
            value = record[name] = float(value)
        if not (isinstance(value, float) and np.isfinite(value)):
            return "bad_field", name
    return ("negative_amount", None) if record["Amount"] < 0 else VALID


def test_fuzzed_message_status_matches_reference_parser(spark):
    # Deliberately corrupt each synthetic payload with one to three random edits.
    fragments = [
        *"{}[]\",:\\'+-.e0 \t\n\x00é/I",
        "",
        "",
        "null",
        "NaN",
        "Infinity",
        "INF",
        "true",
        '"x":',
        "\\u00",
        "//",
    ]
    seed_payloads = [
        make_payload(),
        make_payload(V28="1e2", Amount=" 3 ", note={"a": [1, "b\n"]}),
    ]
    rng, payloads = Random(12), []
    for _ in range(6000):
        payload = rng.choice(seed_payloads)
        for _ in range(rng.randint(1, 3)):
            start = rng.choice([rng.randrange(12), len(payload) - rng.randrange(75)])
            payload = (
                payload[:start]
                + rng.choice(fragments)
                + payload[start + rng.choice([0, 0, 1, 3]) :]
            )
        payloads.append(payload)
    messages_df = make_df(
        spark,
        TRANSACTION_EVENTS,
        [message(*indexed_payload) for indexed_payload in enumerate(payloads)],
    )
    decoded = collect_sorted_rows(
        decode_messages(messages_df.repartition(4)), "msg_value", "status", "bad_field"
    )
    assert len(decoded) == len(payloads)
    assert [row for row in decoded if row[1:] != expected_status(row[0])] == []


def test_numeric_strings_are_cast_to_double(spark):
    messages_df = make_df(
        spark,
        TRANSACTION_EVENTS,
        [message(1, make_payload(V1=" -2e3 ", V2="+.5", V3="n/a"))],
    )
    assert collect_sorted_rows(
        decode_messages(messages_df), "v1", "v2", "v3", "amount"
    ) == [(-2000.0, 0.5, None, 5.0)]


def test_filter_does_not_duplicate_json_parsing(spark, tiny_tables):
    validated_df = ingest.validate_events(spark, tiny_tables)
    for df in (validated_df, validated_df.where("status = 'valid' AND amount > 1")):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert [
            plan.count(f"StructField(seal,{field_type}")
            for field_type in ("Double", "String")
        ] == [1, 1]


def test_result_lines_use_fixed_point_notation(spark):
    schema = """msg_partition int, msg_offset bigint, msg_key string, status string, time_s double,
        prediction int, fraud_probability double, message string"""
    scored_rows = [
        (0, 1, "k", "valid", 1.25e10, 1, 0.03125, "Fraud detected"),
        (0, 2, "", "bad_field", -0.25, None, None, None),
    ]
    assert collect_sorted_rows(
        format_result_lines(make_df(spark, schema, scored_rows)),
        "is_error",
        "result_line",
    ) == [
        (
            False,
            "[k] Time: 12500000000.0 | Prediction: 1 | Probability: 0.0313 | Fraud detected",
        ),
        (True, "[N/A] Time: -0.3 | Error: bad_field"),
    ]


def test_published_messages_are_strict_json_and_round_trip_exactly(spark, rough_tables):
    published_pdf = (
        ingest.publish_transaction_events(spark, rough_tables)
        .toPandas()
        .sort_values("send_rank")
    )
    staged_pdf = pd.read_parquet(f"{rough_tables}/staging_batches.parquet").sort_values(
        "staging_id"
    )
    assert published_pdf.send_rank.tolist() == list(range(1, len(staged_pdf) + 1))
    assert published_pdf.msg_key.tolist() == [
        f"txn_{staging_id}" for staging_id in staged_pdf.staging_id
    ]
    records = [
        json.loads(payload, parse_constant=pytest.fail)
        for payload in published_pdf.msg_value
    ]
    assert all(list(record) == list(PAYLOAD_FIELDS) for record in records)
    expected = staged_pdf[list(PAYLOAD_FIELDS.values())].replace(
        [np.inf, -np.inf], np.nan
    )
    np.testing.assert_array_equal(pd.DataFrame(records), expected)
    np.testing.assert_array_equal(
        published_pdf[["time_s", "amount"]], expected[["time_s", "amount"]]
    )


def test_parses_kafka_addresses_and_records(spark):
    # The broker hostnames are placeholders.
    assert parse_kafka_address("kafka://one:9092,two:9092/payments") == (
        "one:9092,two:9092",
        "payments",
    )
    assert parse_kafka_address("/data/inbox") is None
    with pytest.raises(ValueError, match="<topic>"):
        parse_kafka_address("kafka://one:9092")
    records_df = spark.sql(
        "SELECT X'6B' key, X'7B7D' value, 't' topic, 3 partition, 9L offset, TIMESTAMP'2025-06-02 00:00:01Z' timestamp"
    )
    assert collect_sorted_rows(from_kafka_records(records_df)) == [
        (9, 3, "t", at(1), "k", "{}")
    ]
