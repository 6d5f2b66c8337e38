"""JSON transaction messages: encoding, strict decoding, validation and scoring log formatting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json

from tillwatch.functions.numbers import try_parse_number, finite
from tillwatch.operators.ordering import with_rank
from tillwatch.schemas import COMPONENTS, MESSAGE_ID_COLUMNS

# Maps JSON field names to column names, in serialization and validation order.
PAYLOAD_FIELDS = {
    **{name.upper(): name for name in COMPONENTS},
    "Amount": "amount",
    "Time": "time_s",
}

ARRIVAL_ORDER = ("sent_at", *MESSAGE_ID_COLUMNS)
KEY_PREFIX = "txn_"

REJECTED_MESSAGES = (
    "msg_partition int, msg_offset bigint, topic string, sent_at timestamp_ntz, msg_key string, "
    "msg_value string, status string, bad_field string"
)

_MESSAGE_HASH = "xxhash64(msg_value)"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "broken",
    "maxNumLen": "1000000",
}
# Spark's parser also accepts the unquoted tokens +INF, -INF and +Infinity. This matches them outside strings.
_LENIENT_INFINITY = r'(?s)\A(?:[^"+-]++|"(?:[^"\\]++|\\.)*+"|\+(?!I)|-(?!INF))*+[+-]I'


def encode_messages(
    transactions_df: DataFrame, id_col: str, order: str | None = None
) -> DataFrame:
    """Encode each row's payload fields as a message keyed by ``id_col``. send_rank follows ``order``, or the id by default."""
    fields_sql = ", ".join(
        f"{finite(column)} AS {field}" for field, column in PAYLOAD_FIELDS.items()
    )
    return with_rank(transactions_df, [order or id_col], "send_rank").selectExpr(
        f"concat('{KEY_PREFIX}', {id_col}) AS msg_key",
        "send_rank",
        f"to_json(struct({fields_sql}), map('ignoreNullFields', 'false')) AS msg_value",
    )


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Drop redelivered messages. In streaming, the state store retains every message id, so there is no lateness limit."""
    return messages_df.dropDuplicates(list(MESSAGE_ID_COLUMNS))


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Add the 30 payload columns, status and bad_field. Invalid messages never raise an error.

    A field is valid if it is a finite number or a string that parses as one; otherwise its column is null.
    status is the first match among 'malformed' (not exactly one strict JSON object), 'bad_field' (the
    bad_field column names the first invalid field), 'negative_amount' and 'valid'.
    """
    # Nearly all messages contain plain numbers. Only the rest are parsed again, with string-typed fields.
    parsed_df = messages_df.withColumn("_plain", _parse_json("msg_value", "double"))
    parsed_df = parsed_df.withColumn(
        "_textual", _parse_json("IF(_plain.broken IS NULL, NULL, msg_value)", "string")
    )
    values_expr = f"""CASE WHEN contains(msg_value, 'I') AND msg_value RLIKE r'{_LENIENT_INFINITY}' THEN NULL
        WHEN {_is_single_object("_plain")} THEN transform({_payload_values("_plain")}, number -> {finite("number")})
        WHEN {_is_single_object("_textual")} THEN transform({_payload_values("_textual")}, text -> {try_parse_number("text")})
        END"""

    # The single-element explode blocks predicate pushdown, so downstream filters never reparse a message.
    parsed_df = parsed_df.withColumn(
        "_numbers", expr(f"explode(array({values_expr}))")
    ).drop("_plain", "_textual")
    field_names = ", ".join(f"'{field}'" for field in PAYLOAD_FIELDS)
    first_invalid_index = (
        "int(array_position(transform(_numbers, number -> number IS NULL), true)) - 1"
    )
    decoded_df = parsed_df.selectExpr(
        "*",
        *[
            f"_numbers[{index}] AS {column}"
            for index, column in enumerate(PAYLOAD_FIELDS.values())
        ],
        f"get(array({field_names}), {first_invalid_index}) AS bad_field",
    )
    status_expr = """CASE WHEN _numbers IS NULL THEN 'malformed' WHEN bad_field IS NOT NULL THEN 'bad_field'
        WHEN amount < 0 THEN 'negative_amount' ELSE 'valid' END"""
    return decoded_df.withColumn("status", expr(status_expr)).drop("_numbers")


def _parse_json(json_expr: str, field_type: str) -> Column:
    """Parse a message wrapped between two sentinel objects containing its hash.

    Spark's parser stops after the first value and would ignore trailing text. Both sentinels are parsed
    at their expected positions only if the message is exactly one JSON value.
    """
    sentinel = f"""'{{"seal":', {_MESSAGE_HASH}, '}}'"""
    envelope = expr(
        f"""concat('{{"items":[', {sentinel}, ',', {json_expr}, ',', {sentinel}, ']}}')"""
    )
    fields_ddl = ", ".join(
        f"{field}: {field_type}" for field in ("seal", *PAYLOAD_FIELDS)
    )
    return from_json(
        envelope, f"items array<struct<{fields_ddl}>>, broken string", _STRICT_JSON
    )


def _is_single_object(parsed_col: str) -> str:
    sentinels_match = " AND ".join(
        f"try_cast({parsed_col}.items[{index}].seal AS double) = {_MESSAGE_HASH}"
        for index in (0, 2)
    )
    return f"IF({parsed_col}.broken IS NULL AND size({parsed_col}.items) = 3, {parsed_col}.items[1] IS NOT NULL AND {sentinels_match}, false)"


def _payload_values(parsed_col: str) -> str:
    return f"array({', '.join(f'{parsed_col}.items[1].{field}' for field in PAYLOAD_FIELDS)})"


def valid_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the valid messages as typed rows ready for scoring."""
    return decoded_df.filter("status = 'valid'").drop(
        "msg_value", "status", "bad_field"
    )


def rejected_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid messages with their partition, offset, raw value and rejection reason."""
    columns = (
        *MESSAGE_ID_COLUMNS,
        "topic",
        "sent_at",
        "msg_key",
        "msg_value",
        "status",
        "bad_field",
    )
    return decoded_df.filter("status != 'valid'").select(*columns)


def format_result_lines(scored_df: DataFrame) -> DataFrame:
    """Format one log line per decoded and scored message, showing its prediction or error status."""
    prefix_expr = """format_string('[%s] Time: %s | ', coalesce(nullif(msg_key, ''), 'N/A'),
        IF(time_s IS NULL, 'N/A', format_string('%.1f', time_s)))"""
    result_expr = """IF(status = 'valid',
        format_string('Prediction: %d | Probability: %.4f | %s', prediction, fraud_probability, message),
        concat('Error: ', status))"""
    return scored_df.selectExpr(
        *MESSAGE_ID_COLUMNS,
        "status != 'valid' AS is_error",
        f"{prefix_expr} || {result_expr} AS result_line",
    )
