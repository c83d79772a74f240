"""Validation of the dates that users request from the scoring job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, trim

from salecast.functions.parsing import parse_date
from salecast.operators.calendar import Calendar

_VALID_REQUEST_FILTER = "status IN ('historical', 'future')"


def validate_requests(requests: DataFrame, calendar: Calendar) -> DataFrame:
    """Add ``target_date``, the history's date bounds and ``status``: bad_format, unavailable, historical or future."""
    bounds = dict(zip(("first_date", "last_date"), calendar.bounds(), strict=True))
    parsed = requests.withColumns(
        {"target_date": parse_date(trim("date_text")), **bounds}
    )
    status_expr = """
        CASE WHEN target_date IS NULL THEN 'bad_format'
             WHEN target_date > last_date THEN 'future'
             WHEN target_date >= first_date THEN 'historical'
             ELSE 'unavailable' END"""
    return parsed.withColumn("status", expr(status_expr))


def filter_valid_requests(validated: DataFrame) -> DataFrame:
    """Return the validated requests that can be scored."""
    return validated.filter(_VALID_REQUEST_FILTER)


def filter_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with the raw date text and the rejection reason."""
    rejected = validated.filter(f"NOT {_VALID_REQUEST_FILTER}")
    return rejected.selectExpr(
        "request_id", "requested_at", "date_text", "status AS reason"
    )
