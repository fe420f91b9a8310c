"""Sparse feature text: `index:value` entries with zero-based indices, joined by single spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with an optional exponent. Spark's cast alone would also
# accept padding, 'NaN', 'Infinity', hexadecimal and type suffixes such as '1d'.
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
ENTRY_PATTERN = rf"[+-]?\d++:{NUMBER_PATTERN}"
ENTRIES_PATTERN = rf"{ENTRY_PATTERN}(?: {ENTRY_PATTERN})*+"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(rf"\A{pattern}\z")


def is_finite(number: Column) -> Column:
    return F.abs(number) < float("inf")


def parse_indices(entries_col: str) -> Column:
    """Parse the feature indices into an array, with null for any invalid integer."""
    return F.regexp_extract_all(entries_col, F.lit("(?:^| )([^ :]++):")).try_cast(
        "array<int>"
    )


def parse_values(entries_col: str) -> Column:
    """Parse the feature values into an array, with null for any non-numeric value."""
    return F.regexp_extract_all(entries_col, F.lit(":([^ ]++)")).try_cast(
        "array<double>"
    )


def strip_label(line_col: str) -> Column:
    """Strip the leading 0 or 1 label from a line, leaving its feature entries."""
    return F.expr(f"substring({line_col}, 3)")


def share_map(feature_text: str) -> Column:
    """Parse published shares into a map from feature index to integer hundredths."""
    return F.expr(
        f"""map_from_entries(transform(split({feature_text}, ' '), entry -> struct(
                int(substring_index(entry, ':', 1)),
                bigint(rint(double(substring_index(entry, ':', -1)) * 100)))))"""
    )
