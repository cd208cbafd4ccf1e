"""Decode and validate raw JSON messages, in batch or streaming. Invalid messages never fail the job."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import payloads
from tidemark.functions.display import format_decimal, format_feature_value
from tidemark.functions.exact_json import parse_exact_fields
from tidemark.functions.instants import truncate_to_millis, parse_instant, utc_date
from tidemark.session import ship_library

# Payload fields for each message type.
EVENT_FIELDS = ("user_id", "content_id", "event_type", "dwell_time_ms", "timestamp")
METADATA_FIELDS = ("content_id", "category", "creator_id", "publish_timestamp")
FEATURE_FIELDS = ("entity_id", "feature_name", "feature_value", "computed_at")
METRIC_FIELDS = ("late_events_dropped", "current_watermark", "wall_clock_time")

# Sentinel watermark reported by a job that has not processed any events yet.
NO_WATERMARK = -(2**63)

ACCEPTED = "accepted"
ARRIVAL_COLUMNS = ("arrival_seq", "arrived_at")


def _with_columns_evaluated_once(
    messages: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add expensive columns through a one-row generator, which stops Catalyst from inlining them into later filters."""
    packed = F.struct(*(value.alias(name) for name, value in columns.items()))
    return (
        messages.withColumn("_packed", packed)
        .select("*", F.inline(F.array("_packed")))
        .drop("_packed")
    )


def _parse_payloads(
    messages: DataFrame,
    fields: Sequence[str],
    decoded_cols: Mapping[str, Column],
    fallback_conditions: Iterable[Column] = (),
    variants: Sequence[str] = (),
) -> DataFrame:
    """Parse each payload's `fields`, as strings unless listed in `variants`, and add `decoded_cols`.

    Spark parses every payload. The exact Python parser is only a fallback, for payloads that look like a JSON object
    but that Spark rejects, and for those matching any of the `fallback_conditions`.
    """
    ship_library(messages.sparkSession)
    schema = ", ".join(
        f"{name} {'variant' if name in variants else 'string'}" for name in fields
    )
    payload = F.col("payload")
    parsed = _with_columns_evaluated_once(
        messages, {"fields": payloads.parse_fields(payload, schema)}
    )
    needs_fallback = reduce(
        or_,
        fallback_conditions,
        F.isnull("fields") & payloads.looks_like_object(payload),
    )
    reparsed = parsed.withColumn(
        "exact", parse_exact_fields(F.when(needs_fallback, payload), fields)
    )
    return _with_columns_evaluated_once(reparsed, decoded_cols).drop("fields", "exact")


def _parsed_field(name: str) -> Column:
    return F.col(f"fields.{name}")


def _field(name: str) -> Column:
    return F.expr(f"if(exact IS NULL, fields.{name}, exact.{name}.text)")


def _exact_field(name: str, pattern: str, subfield: str = "text") -> Column:
    """Return a field from the exact parser if its JSON matches `pattern`, otherwise null."""
    return F.expr(
        f"if(exact.{name}.json RLIKE r'{pattern}', exact.{name}.{subfield}, NULL)"
    )


def _parsed_or_exact(parsed: Column, exact: Column) -> Column:
    return F.when(F.isnull("exact"), parsed).otherwise(exact)


def _may_be_rewritten(name: str) -> Column:
    return payloads.may_be_reformatted(_parsed_field(name))


def _is_nested(name: str) -> Column:
    return _parsed_or_exact(
        payloads.is_nested(F.col("payload"), name, _parsed_field(name)),
        _exact_field(name, r"^[{\[]").isNotNull(),
    )


def _string_field(name: str) -> Column:
    return _parsed_or_exact(
        payloads.string_or_null(F.col("payload"), name, _parsed_field(name)),
        _exact_field(name, '^"'),
    )


def _validation_outcome(
    required_fields: Iterable[str], error_conditions: Iterable[Column]
) -> Column:
    return (
        F.when(F.expr("fields IS NULL AND exact IS NULL"), "malformed")
        .when(
            reduce(
                or_, (_field(name).isNull() for name in required_fields), F.lit(False)
            ),
            "missing_field",
        )
        .when(reduce(or_, error_conditions, F.lit(False)), "bad_field")
        .otherwise(ACCEPTED)
    )


def inspect_events(messages: DataFrame) -> DataFrame:
    """Add a validation `outcome` and the decoded event fields to every message.

    An event with an unparseable timestamp is not rejected: it uses its arrival time and is flagged `time_is_fallback`.
    """
    dwell_ms = payloads.try_parse_int32(_field("dwell_time_ms"))
    error_conditions = [
        _is_nested(name) for name in EVENT_FIELDS if name != "dwell_time_ms"
    ]
    string_fields = "user_id", "content_id", "event_type"
    decoded_cols = {
        **{name: _field(name) for name in string_fields},
        "dwell_time_ms": dwell_ms,
        "event_time": parse_instant(_field("timestamp")),
        "outcome": _validation_outcome(
            ["user_id", "timestamp"],
            [
                *error_conditions,
                _field("dwell_time_ms").isNotNull() & dwell_ms.isNull(),
            ],
        ),
    }
    return _parse_payloads(
        messages, EVENT_FIELDS, decoded_cols, map(_may_be_rewritten, string_fields)
    ).withColumns(
        {
            "event_time": F.coalesce("event_time", truncate_to_millis("arrived_at")),
            "time_is_fallback": F.isnull("event_time"),
        }
    )


def inspect_metadata(messages: DataFrame) -> DataFrame:
    """Add a validation `outcome` and the decoded content metadata to every message."""
    decoded_cols = {name: _field(name) for name in METADATA_FIELDS}
    decoded_cols["outcome"] = _validation_outcome(
        ["content_id"], map(_is_nested, METADATA_FIELDS)
    )
    return _parse_payloads(
        messages, METADATA_FIELDS, decoded_cols, map(_may_be_rewritten, METADATA_FIELDS)
    )


def inspect_features(messages: DataFrame) -> DataFrame:
    """Add a validation `outcome` and the decoded feature record to every message.

    Numeric values go to `value_double` and all others to `value_json`. `computed_at_text` and `shown` hold the
    timestamp and the value as display strings.
    """
    key_cols = {name: _string_field(name) for name in ("entity_id", "feature_name")}
    decoded_cols = {
        **key_cols,
        "value": _parsed_field("feature_value"),
        "exact_value": F.col("exact.feature_value"),
        "computed_at_text": _string_field("computed_at"),
        "outcome": _validation_outcome(
            key_cols,
            (F.coalesce(key_col, F.lit("")) == "" for key_col in key_cols.values()),
        ),
    }
    value = F.col("value")
    exact = F.col("exact_value")
    exact_number = F.when(exact["json"].rlike(r"^[-\d]"), exact["json"].cast("double"))
    number = F.coalesce(exact_number, payloads.number_or_null(value))
    exact_display = F.when(
        exact["json"].rlike(r"^-?\d+[.eE]"), format_decimal(exact_number)
    ).otherwise(exact["text"])
    typed_cols = {
        "computed_at": parse_instant(F.col("computed_at_text")),
        "value_double": number,
        "value_json": F.when(
            number.isNull(), F.coalesce(exact["json"], payloads.canonical_json(value))
        ),
    }
    parsed_display = F.when(
        F.col("value_json").startswith("{"), F.col("value_json")
    ).otherwise(format_feature_value(value))
    fallback_conditions = [payloads.may_be_long_integer(_parsed_field("feature_value"))]
    inspected = _parse_payloads(
        messages,
        FEATURE_FIELDS,
        decoded_cols,
        fallback_conditions,
        variants=["feature_value"],
    )
    return (
        inspected.withColumns(typed_cols)
        .withColumn("shown", F.coalesce(exact_display, parsed_display))
        .drop("value", "exact_value")
    )


def inspect_metrics(messages: DataFrame) -> DataFrame:
    """Add a validation `outcome` and the metric fields to every message. Values other than 64-bit integers are null."""
    decoded_cols = {
        name: _parsed_or_exact(
            payloads.integer_or_null(_parsed_field(name)),
            _exact_field(name, r"^-?\d+$").try_cast("bigint"),
        )
        for name in METRIC_FIELDS
    }
    decoded_cols["outcome"] = _validation_outcome([], [])
    return _parse_payloads(
        messages, METRIC_FIELDS, decoded_cols, variants=METRIC_FIELDS
    )


def accepted(inspected: DataFrame) -> DataFrame:
    """Return the decoded rows of the accepted messages."""
    return inspected.filter(F.col("outcome") == ACCEPTED).drop(
        "message_key", "payload", "outcome"
    )


def rejected_messages(inspected: DataFrame) -> DataFrame:
    """Return the raw rejected messages with their rejection reason."""
    return inspected.filter(F.col("outcome") != ACCEPTED).select(
        *ARRIVAL_COLUMNS, "message_key", "payload", "outcome"
    )


def decode_events(messages: DataFrame) -> DataFrame:
    return accepted(inspect_events(messages))


def decode_metadata(messages: DataFrame) -> DataFrame:
    return accepted(inspect_metadata(messages))


def decode_features(messages: DataFrame) -> DataFrame:
    return accepted(inspect_features(messages))


def decode_metrics(messages: DataFrame) -> DataFrame:
    return accepted(inspect_metrics(messages))


def with_lag(metrics: DataFrame) -> DataFrame:
    """Fill null metrics with 0 and add the watermark lag as `lag_seconds` (null if watermark or clock is unknown)."""
    watermark_ms = F.col("current_watermark")
    wall_clock_ms = F.col("wall_clock_time")
    lag_ms = (wall_clock_ms.cast("decimal(20,0)") - watermark_ms).cast("double")
    lag_seconds = F.when(
        (wall_clock_ms != 0) & ~watermark_ms.isin(0, NO_WATERMARK),
        F.greatest(lag_ms, F.lit(0.0)) / 1000,
    )
    return metrics.fillna(0, list(METRIC_FIELDS)).withColumn("lag_seconds", lag_seconds)


def clear_accepted_payloads(inspected: DataFrame) -> DataFrame:
    """Null out the key and payload of accepted messages, which make up most of the data and are no longer needed."""
    is_rejected = F.col("outcome") != ACCEPTED
    return inspected.withColumns(
        {name: F.when(is_rejected, F.col(name)) for name in ("message_key", "payload")}
    )


def build_outcome_log(inspected_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per message, tagged with its `source`. Only rejected messages keep their key and payload."""
    columns = (*ARRIVAL_COLUMNS, "message_key", "payload", "outcome")
    source_logs = (
        df.select(F.lit(name).alias("source"), *columns)
        for name, df in inspected_by_source.items()
    )
    return clear_accepted_payloads(reduce(DataFrame.unionByName, source_logs))


def daily_outcomes(outcome_log: DataFrame) -> DataFrame:
    """Count messages by source, day and outcome, with each outcome's share of the source's daily total."""
    day = utc_date("arrived_at").alias("arrival_date")
    counts = outcome_log.groupBy("source", day, "outcome").agg(
        F.count("*").alias("messages")
    )
    daily_total = F.sum("messages").over(Window.partitionBy("source", "arrival_date"))
    return counts.withColumn("share", F.col("messages") / daily_total)
