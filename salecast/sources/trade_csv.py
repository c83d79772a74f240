"""Parse CSV exports of the trade sheet line by line, so invalid lines can be quarantined with their raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from salecast.functions.parsing import split_csv_fields, parse_as, row_status, unquote
from salecast.sources.schemas import TRADE_SHEET


def parse_trade_lines(lines: DataFrame) -> DataFrame:
    """Add the ten trade columns and a ``status`` to each line, dropping headers and empty lines.

    The status is 'bad_fields' if the line does not split into ten fields, else 'bad_date', 'bad_number' or 'ok'.
    """
    data_lines = lines.filter("line_no <> 1 AND line_text <> ''")
    split = data_lines.withColumn(
        "fields", split_csv_fields(col("line_text"), len(TRADE_SHEET))
    )
    raw = split.withColumns(
        {f"raw_{name}": unquote(f"fields[{i}]") for i, name in enumerate(TRADE_SHEET)}
    )
    typed = raw.withColumns(
        {
            name: parse_as(col(f"raw_{name}"), dtype)
            for name, dtype in TRADE_SHEET.items()
        }
    )
    status = when(isnull("fields"), "bad_fields").otherwise(row_status(TRADE_SHEET))
    return typed.select(*lines.columns, *TRADE_SHEET, status.alias("status"))
