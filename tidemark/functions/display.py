"""Input normalization and display formatting for the feature viewer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions import payloads

# The code points with the Unicode White_Space property.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)

# Health overview placeholders for missing data, and the threshold for displaying ages in minutes.
NEVER_UPDATED_LABEL = "Awaiting"
NO_FEATURES_LABEL = "Waiting..."
UNKNOWN_LAG_LABEL = "N/A"
MINUTES_DISPLAY_THRESHOLD_SECONDS = 120


def strip_whitespace(text: Column | str) -> Column:
    return F.btrim(text, F.lit("".join(map(chr, WHITESPACE_CODE_POINTS))))


def age_label(seconds: Column) -> Column:
    """Format an age, e.g. `119s` or `2m`. A null age means never updated and returns a placeholder."""
    return (
        F.when(seconds.isNull(), NEVER_UPDATED_LABEL)
        .when(
            seconds < MINUTES_DISPLAY_THRESHOLD_SECONDS, F.format_string("%ds", seconds)
        )
        .otherwise(F.format_string("%dm", F.floor(seconds / 60)))
    )


def format_lag(seconds: Column) -> Column:
    """Format a watermark lag, e.g. `30.5s`. A null lag means not yet known and returns a placeholder."""
    return F.when(seconds.isNull(), UNKNOWN_LAG_LABEL).otherwise(
        F.format_string("%.1fs", seconds)
    )


def format_name_list(names: Column) -> Column:
    """Format an array of names as a sorted, comma-separated string."""
    return F.when(
        F.array_size(names) > 0, F.array_join(F.sort_array(names), ", ")
    ).otherwise(NO_FEATURES_LABEL)


def format_decimal(number: Column) -> Column:
    return F.format_string("%.4f", number)


def format_feature_value(value: Column) -> Column:
    """Format a JSON feature value for display: floats to four decimal places, objects as JSON, others as strings."""
    number = payloads.number_or_null(value)
    is_float = number.isNotNull() & payloads.integer_or_null(value).isNull()
    return F.when(is_float, format_decimal(number)).otherwise(
        F.coalesce(value.try_cast("string"), F.lit("None"))
    )
