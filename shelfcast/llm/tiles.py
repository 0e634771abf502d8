"""Compute one tile of the product of a sparse binary matrix with its transpose."""

import numpy as np

from shelfcast.llm import arrays

# Columns (dense) or entries (sparse) per step. Bounds memory to a multiple of the tile's row count.
_STEP = 2048
# Approximate speedup per addition of a dense product over a sparse one.
_DENSE_SPEEDUP = 128


def count_overlaps(
    columns: np.ndarray,
    row_lengths: np.ndarray,
    is_left: np.ndarray,
    is_right: np.ndarray,
) -> np.ndarray:
    """Count the columns shared by each pair of left and right rows.

    ``columns`` concatenates each row's distinct columns; ``row_lengths`` gives the count per row.
    """
    order = np.argsort(columns)
    row_idx = arrays.lengths_to_segment_ids(row_lengths)[order]
    col_idx = np.cumsum(arrays.run_start_mask(columns[order])) - 1

    counts = np.zeros((is_left.sum(), is_right.sum()), np.int64)
    pair_counts = (
        np.bincount(col_idx, is_left[row_idx]) * np.bincount(col_idx, is_right[row_idx])
    )[col_idx]
    is_dense = pair_counts * _DENSE_SPEEDUP > counts.size
    is_sparse = (pair_counts > 0) & ~is_dense
    _add_dense_overlaps(counts, row_idx[is_dense], col_idx[is_dense], is_left, is_right)
    _add_sparse_overlaps(
        counts, row_idx[is_sparse], col_idx[is_sparse], is_left, is_right
    )
    return counts


def _add_dense_overlaps(counts, row_idx, col_idx, is_left, is_right) -> None:
    """Add overlaps from dense columns to ``counts``, multiplying one panel of columns at a time."""
    col_idx = np.cumsum(arrays.run_start_mask(col_idx)) - 1
    n_cols = col_idx.max(initial=-1) + 1
    for offset in range(0, n_cols, _STEP):
        start, stop = np.searchsorted(col_idx, [offset, offset + _STEP])
        panel = np.zeros((len(is_left), min(_STEP, n_cols - offset)), np.float32)
        panel[row_idx[start:stop], col_idx[start:stop] - offset] = 1
        counts += (panel[is_left] @ panel[is_right].T).astype(np.int64)


def _add_sparse_overlaps(counts, row_idx, col_idx, is_left, is_right) -> None:
    """Increment ``counts`` for each pair of left and right entries in the same column."""
    left_mask = is_left[row_idx]
    right_mask = is_right[row_idx]
    left_rows = (np.cumsum(is_left) - 1)[row_idx[left_mask]]
    left_cols = col_idx[left_mask]
    right_rows = (np.cumsum(is_right) - 1)[row_idx[right_mask]]
    right_cols = col_idx[right_mask]
    for offset in range(0, len(left_rows), _STEP):
        chunk = slice(offset, offset + _STEP)
        starts = np.searchsorted(right_cols, left_cols[chunk])
        lengths = np.searchsorted(right_cols, left_cols[chunk], "right") - starts
        row_offsets = np.repeat(left_rows[chunk] * counts.shape[1], lengths)
        np.add.at(
            counts.ravel(),
            row_offsets + right_rows[arrays.concat_ranges(starts, lengths)],
            1,
        )


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's connected component, given edges ``(src, dst)``."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
