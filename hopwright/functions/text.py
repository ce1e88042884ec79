"""Message templates and formatting helpers for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    concat,
    format_string,
    lit,
    when,
)

# Report message templates, and formats for label lists and decimal numbers.
MAX_VALUE_TEMPLATE = "%s is the maximum value in the graph"
COST_TEMPLATE = "Minimum cost to get from %s to %s is %s"
ROUTE_TEMPLATE = "Shortest path to get from %s to %s is %s with cost %s"
LABEL_SEPARATOR = ", "
MISSING_LABEL = "null"
PLAIN_DECIMAL_FORMAT = "0.############################"


def format_message(template: str, *values: Column, about: Column) -> Column:
    """Format `template` with `values`, or return null if `about` is null."""
    return when(about.isNotNull(), format_string(template, *values))


def join_labels(labels: Column) -> Column:
    """Format an array of labels as `A, B, C`. Null labels are rendered as the string `null`."""
    return array_join(labels, LABEL_SEPARATOR, MISSING_LABEL)


def wrap_in_brackets(text: Column) -> Column:
    """Wrap `text` in square brackets."""
    return concat(lit("["), text, lit("]"))


def format_plain_decimal(number: Column) -> Column:
    """Format a number to at most 28 decimal places, without exponent, grouping or trailing zeros."""
    return call_function("format_number", number, lit(PLAIN_DECIMAL_FORMAT))


def join_with_commas(values: Column) -> Column:
    """Format an array of ids or numbers as `1,2,3`."""
    return array_join(values.cast("array<string>"), ",")
