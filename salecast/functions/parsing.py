"""Strict parsers for strings from sheets, exports and requests. Each returns null for invalid input."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_extract_all,
    substring_index,
    when,
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_DECIMAL_PATTERN = r"-?\d+(\.\d+)?"
_INTEGER_PATTERN = r"-?\d+(\.0+)?"
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def parse_date(text: Column, allow_time: bool = False) -> Column:
    """Parse a valid YYYY-MM-DD date. With ``allow_time``, a trailing ' HH:MM:SS' is accepted and discarded."""
    return _null_unless_matches(
        text, f"{_DATE_PATTERN}({_TIME_PATTERN})?" if allow_time else _DATE_PATTERN
    ).try_cast("date")


def parse_decimal(text: Column) -> Column:
    """Parse a double with an optional minus sign and decimal point. Exponents, spaces and separators are invalid."""
    return _null_unless_matches(text, _DECIMAL_PATTERN).try_cast("double")


def parse_integer(text: Column) -> Column:
    """Parse an integer that fits in a bigint."""
    return substring_index(
        _null_unless_matches(text, _INTEGER_PATTERN), ".", 1
    ).try_cast("bigint")


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string column as one of the supported sheet data types."""
    if data_type == "date":
        return parse_date(text, allow_time=True)
    if data_type == "double":
        return parse_decimal(text)
    return parse_integer(text) if data_type == "bigint" else text


def row_status(schema: Mapping[str, str]) -> Column:
    """Return 'bad_date', 'bad_number' or 'ok'. A parse failure is a null column whose ``raw_`` column is not null."""

    def parse_failure_sql(*types: str) -> str:
        return " OR ".join(
            f"raw_{name} IS NOT NULL AND {name} IS NULL"
            for name in schema
            if schema[name] in types
        )

    when_clauses = f"WHEN {parse_failure_sql('date')} THEN 'bad_date' WHEN {parse_failure_sql('bigint', 'double')} THEN 'bad_number'"
    return expr(f"CASE {when_clauses} ELSE 'ok' END").alias("status")


def split_csv_fields(line: Column, n_fields: int) -> Column:
    """Split a CSV line, preserving quotes. Return null unless it has exactly ``n_fields`` and no unclosed quotes."""
    terminated_line = concat(line, lit(","))
    return regexp_extract_all(
        _null_unless_matches(
            terminated_line, f"(?:(?:{_CSV_FIELD_PATTERN}),){{{n_fields}}}"
        ),
        lit(f"({_CSV_FIELD_PATTERN}),"),
    )


def unquote(field: str) -> Column:
    """Unquote a CSV field given as a SQL expression. Empty fields become null."""
    unquoted_sql = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return expr(
        f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN {field} LIKE '"%' THEN {unquoted_sql} ELSE {field} END"""
    )
