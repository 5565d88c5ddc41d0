"""Executor-side routines for quantiles, based on sorting each column of a bounded set of rows.

Rows have key columns and a ``values`` array in which missing values are null.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Buckets of width 1/16 cover -1024 to 1024. Out-of-range values fall into the first or last bucket.
_BUCKETS_PER_UNIT, _REACH = 16, 1024
_MISSING_BUCKET = _BUCKETS_PER_UNIT * _REACH + 1


def compute_group_quantiles(
    group: pa.Table, quantiles: Mapping[str, float], schema: pa.Schema
) -> pa.Table:
    """Given all rows of a group, return one row per ``feature_no`` with the keys, ``n_values`` and quantiles."""
    sorted_columns = np.sort(_to_matrix(group["values"]).T.copy())
    feature_indices = np.arange(len(sorted_columns))
    n_values = (~np.isnan(sorted_columns)).sum(axis=1)
    result = {
        key: pa.repeat(group[key][0], len(sorted_columns))
        for key in group.column_names
        if key != "values"
    }
    for name, q in quantiles.items():
        position = float(q) * np.maximum(n_values - 1, 0)
        lower, upper = (
            sorted_columns[feature_indices, round_fn(position).astype(int)]
            for round_fn in (np.floor, np.ceil)
        )
        with np.errstate(invalid="ignore", over="ignore"):
            result[name] = pa.array(
                lower + (upper - lower) * (position - np.floor(position)),
                mask=n_values == 0,
            )
    return pa.Table.from_pydict(
        result | {"feature_no": feature_indices, "n_values": n_values}, schema
    )


def partial_histograms(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield the count ``n``, minimum ``low`` and maximum ``high`` per batch, group, ``feature_no`` and ``bucket``.

    Missing values are reported as a null bucket with ``n`` = 0.
    """
    for batch in filter(len, batches):
        values, keys = _to_matrix(batch["values"]), [
            name for name in batch.schema.names if name != "values"
        ]
        for row_indices in _group_row_indices(batch, keys):
            histogram = _build_histogram(np.sort(values[row_indices].T.copy()))
            key_columns = {
                key: pa.repeat(batch[key][row_indices[0]], len(histogram["n"]))
                for key in keys
            }
            yield pa.RecordBatch.from_pydict(key_columns | histogram, schema)


def _to_matrix(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(values).to_numpy(zero_copy_only=False).reshape(len(values), -1)
    )


def _group_row_indices(batch: pa.RecordBatch, keys: list[str]) -> list[np.ndarray]:
    all_indices = np.arange(len(batch))
    if not keys:
        return [all_indices]
    groups = pa.table(
        {key: batch[key] for key in keys} | {"_row": all_indices}
    ).group_by(keys, use_threads=False)
    return [
        indices.values.to_numpy()
        for indices in groups.aggregate([("_row", "list")])["_row_list"]
    ]


def _build_histogram(columns: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
    """Build a histogram from sorted columns, where each bucket is a contiguous run and missing values come last."""
    values, n_rows = columns.ravel(), columns.shape[1]
    buckets = np.fmin(
        np.floor(_BUCKETS_PER_UNIT * np.clip(values, -_REACH, _REACH)), _MISSING_BUCKET
    )
    is_bucket_start = np.append(True, buckets[1:] != buckets[:-1])
    is_bucket_start[::n_rows] = True
    starts = np.flatnonzero(is_bucket_start)
    ends = np.append(starts[1:], len(values))
    is_missing = buckets[starts] == _MISSING_BUCKET
    return {
        "feature_no": starts // n_rows,
        "bucket": pa.array(buckets[starts].astype(np.int64), mask=is_missing),
        "n": np.where(is_missing, 0, ends - starts),
        "low": pa.array(values[starts], mask=is_missing),
        "high": pa.array(values[ends - 1], mask=is_missing),
    }
