"""Turning the packed series of one task into NumPy matrices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def chunks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches cut to at most ``rows`` each, which bounds the matrices made from them."""
    return (
        batch.slice(start, rows)
        for batch in batches
        for start in range(0, batch.num_rows, rows)
    )


def points(
    series: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row number, day and value of every point in the ``days`` and ``values`` arrays."""
    rows = np.repeat(
        np.arange(series.num_rows), pc.list_value_length(series["days"]).to_numpy()
    )
    return (
        rows,
        pc.list_flatten(series["days"]).to_numpy(),
        pc.list_flatten(series["values"]).to_numpy(),
    )


def shared_days(series: pa.Table) -> np.ndarray:
    """The sorted days that at least two series have. No other day matters when series are compared."""
    days, counts = np.unique(points(series)[1], return_counts=True)
    return days[counts > 1]


def to_dense_matrix(
    series: pa.Table | pa.RecordBatch, calendar: np.ndarray, missing: float
) -> np.ndarray:
    """A matrix with a row per series and a column per day of the sorted ``calendar``."""
    rows, days, values = points(series)
    wanted = np.isin(days, calendar)
    matrix = np.full((series.num_rows, len(calendar)), missing)
    matrix[rows[wanted], np.searchsorted(calendar, days[wanted])] = values[wanted]
    return matrix
