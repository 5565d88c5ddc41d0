"""Executor-side routines for correlations: pairwise column moments over bounded chunks of rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A centred sum of squares below this fraction of the raw sum has lost too much precision to cancellation.
_CANCELLATION_TOLERANCE = 1e-4

# Sum products over this many rows at a time to keep temporary arrays small relative to a chunk.
_SLICE_ROWS = 2048


def partial_moments(
    batches: Iterator[pa.RecordBatch], max_rows: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield per-group pairwise moments for a partition of keys and ``values``, in chunks of about ``max_rows``."""
    for chunk in _iter_chunks(batches, max_rows):
        keys = chunk.drop_columns("values")
        for row_indices in _group_row_indices(keys):
            moments = _compute_pairwise_moments(
                _take_rows_as_matrix(chunk["values"], row_indices)
            )
            key_columns = {
                key: pa.repeat(keys[key][row_indices[0]], len(moments["n"]))
                for key in keys.column_names
            }
            yield pa.RecordBatch.from_pydict(key_columns | moments, schema)


def _take_rows_as_matrix(
    values: pa.ChunkedArray, row_indices: np.ndarray
) -> np.ndarray:
    """Copy the selected rows into a matrix, one batch at a time. ``row_indices`` must be ascending."""
    matrix = np.empty((len(row_indices), len(values[0])))
    batch_offset = 0
    for batch in values.chunks:
        start, end = row_indices.searchsorted([batch_offset, batch_offset + len(batch)])
        flat_values = pc.list_flatten(
            batch.take(row_indices[start:end] - batch_offset)
        ).to_numpy(zero_copy_only=False)
        matrix[start:end] = flat_values.reshape(-1, matrix.shape[1])
        batch_offset += len(batch)
    return matrix


def _group_row_indices(keys: pa.Table) -> list[np.ndarray]:
    all_indices = np.arange(len(keys))
    if not keys.column_names:
        return [all_indices]
    groups = keys.append_column("_row", pa.array(all_indices)).group_by(
        keys.column_names, use_threads=False
    )
    return [
        indices.values.to_numpy()
        for indices in groups.aggregate([("_row", "list")])["_row_list"]
    ]


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= max_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer)


def _compute_pairwise_moments(values: np.ndarray) -> dict[str, np.ndarray]:
    """Compute the moments of each column pair a < b over the rows where both are present."""
    matrices, is_imprecise = _compute_moment_matrices(values)
    for pair in np.argwhere(np.triu(is_imprecise | is_imprecise.T, 1)):
        pair_values = values[:, pair]
        recomputed, _ = _compute_moment_matrices(
            pair_values[~np.isnan(pair_values).any(axis=1)]
        )
        for name, matrix in matrices.items():
            matrix[np.ix_(pair, pair)] = recomputed[name]
    a, b = np.triu_indices(values.shape[1], 1)
    moments = {
        "a": a,
        "b": b,
        "n": matrices["n"][a, b].astype(np.int64),
        "products": matrices["products"][a, b],
    }
    for name in ("origin", "offset", "squares"):
        moments |= {
            f"{name}_a": matrices[name][a, b],
            f"{name}_b": matrices[name][b, a],
        }
    return moments


def _compute_moment_matrices(
    values: np.ndarray,
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the moment matrices and a mask of numerically unreliable entries.

    Entry [a, b] describes column a over the rows where both a and b are present. A mean is ``origin`` plus
    ``offset``. The origin is one of the column's own values, so that large values keep their precision and a
    constant column gives exact zeros. ``squares`` and ``products`` are centred on the means.
    """
    is_present = ~np.isnan(values)
    origin = np.nan_to_num(
        values[is_present.argmax(axis=0), np.arange(values.shape[1])]
    )
    n, sums, raw_squares, raw_products = np.zeros((4, len(origin), len(origin)))
    for start in range(0, len(values), _SLICE_ROWS):
        row_slice = slice(start, start + _SLICE_ROWS)
        shifted = np.where(is_present[row_slice], values[row_slice] - origin, 0.0)
        mask = is_present[row_slice].astype(float)
        n += mask.T @ mask
        sums += shifted.T @ mask
        raw_squares += (shifted**2).T @ mask
        raw_products += shifted.T @ shifted
    offset = sums / np.maximum(n, 1.0)
    matrices = {
        "n": n,
        "origin": np.tile(origin[:, None], len(origin)),
        "offset": offset,
        "squares": raw_squares - sums * offset,
        "products": raw_products - sums * offset.T,
    }
    return matrices, matrices["squares"] < _CANCELLATION_TOLERANCE * raw_squares
