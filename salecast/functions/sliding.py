"""Rolling statistics over the amounts of sorted rows, computed on Arrow batches inside a Spark task.

Spark's built-in sliding window frame re-aggregates the whole frame for every row. This implementation is several
times faster on the same blocks, and this step dominates the runtime of a feature build.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

STATISTICS = ("long_sum", "long_mean", "long_std", "short_mean", "trend")
COUNTS = ("n_means", "n_trends")


def append_rolling_statistics(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    long_window: int,
    short_window: int,
) -> Iterator[pa.RecordBatch]:
    """Append ``STATISTICS`` and ``COUNTS`` to rows with ``amount`` and ``n_rows``, resetting when ``keys`` change.

    The input is run-length encoded: each row represents ``n_rows`` consecutive identical rows. Each statistic is
    averaged over the rows of the run where it is non-null; ``n_means`` and ``n_trends`` count those rows. Statistics
    are constant once a run fills the long window, so the last computed value is weighted to cover the remainder.
    """
    lookback = long_window - 1
    carryover = np.full(lookback, np.nan)
    last_key = None
    for batch in filter(len, batches):
        amounts, n_rows = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("amount", "n_rows")
        )
        is_group_start = np.zeros(len(batch), bool)
        for key in keys:
            is_group_start[pc.run_end_encode(batch[key]).run_ends.to_numpy()[:-1]] = (
                True
            )
        is_group_start[0] = last_key != [batch[key][0].as_py() for key in keys]
        last_key = [batch[key][-1].as_py() for key in keys]

        # NaNs occupy window positions but are not aggregated, so NaN padding before a group resets the window.
        padding = is_group_start * lookback
        repeats = np.minimum(n_rows, long_window)
        run_ends = (padding + repeats).cumsum()
        weights = np.tile([0, 1], len(batch)).repeat(
            np.column_stack([padding, repeats]).ravel()
        )
        series = np.concatenate(
            [carryover, np.where(weights, amounts.repeat(padding + repeats), np.nan)]
        )
        weights[run_ends - 1] += n_rows - repeats
        carryover = series[len(series) - lookback :]

        means, counts = {}, {}
        for name, values in _window_statistics(
            series, long_window, short_window
        ).items():
            valid_weights = np.where(np.isnan(values), 0, weights)
            counts[name] = np.add.reduceat(valid_weights, run_ends - repeats)
            sums = np.add.reduceat(
                np.where(valid_weights, values, 0) * valid_weights, run_ends - repeats
            )
            means[name] = pa.array(
                sums / np.maximum(counts[name], 1), mask=counts[name] == 0
            )
        new_columns = {
            **means,
            "n_means": pa.array(counts["long_mean"]),
            "n_trends": pa.array(counts["trend"]),
        }
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *new_columns.values()], [*batch.schema.names, *new_columns]
        )


def _window_statistics(
    series: np.ndarray, long_window: int, short_window: int
) -> dict[str, np.ndarray]:
    """Compute statistics for every full window of ``series``. An all-NaN window gives NaN (0 for ``long_std``)."""
    valid_mask = (~np.isnan(series)).astype(np.float64)
    values = np.where(valid_mask, series, 0)
    lags = [
        slice(long_window - 1 - lag, len(series) - lag) for lag in range(long_window)
    ]
    short_count, short_sum = (
        sum(column[lag] for lag in lags[:short_window])
        for column in (valid_mask, values)
    )
    long_count = sum((valid_mask[lag] for lag in lags[short_window:]), short_count)
    long_sum = sum((values[lag] for lag in lags[short_window:]), short_sum)
    with np.errstate(invalid="ignore"):
        long_mean = long_sum / long_count
        short_mean = short_sum / short_count
    sum_squared_deviations = sum(
        valid_mask[lag] * (values[lag] - long_mean) ** 2 for lag in lags
    )
    return {
        "long_sum": np.where(long_count > 0, long_sum, np.nan),
        "long_mean": long_mean,
        "long_std": np.where(
            long_count > 1,
            np.sqrt(sum_squared_deviations / np.maximum(long_count - 1, 1)),
            0,
        ),
        "short_mean": short_mean,
        "trend": short_mean - long_mean,
    }
