"""Sinks for reports and thresholds. Each writes to a new directory and reads the result back."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report as Parquet, rebalancing partitions to avoid small files."""
    report.hint("rebalance").write.parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def write_thresholds(thresholds: DataFrame, path: str) -> DataFrame:
    """Write per-company thresholds as one JSON document, ``{"thresholds": [{"company": ..., ...}, ...]}``."""
    document = thresholds.selectExpr(
        "sort_array(collect_list(struct(*))) AS thresholds"
    )
    document.write.json(path)
    return (
        thresholds.sparkSession.read.schema(document.schema)
        .json(path)
        .selectExpr("inline(thresholds)")
    )
