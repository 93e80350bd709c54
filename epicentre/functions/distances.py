"""The nearest of a list of edges, for all points of a batch at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def distances(px: np.ndarray, py: np.ndarray, x1: np.ndarray, y1: np.ndarray, x2: np.ndarray, y2: np.ndarray) -> np.ndarray:
    """Euclidean distance of each point to its segment, exactly that of the end where that is closest."""
    dx, dy = x2 - x1, y2 - y1
    len2 = dx * dx + dy * dy
    with np.errstate(all="ignore"):
        t = ((px - x1) * dx + (py - y1) * dy) / len2
        start, between = (len2 == 0) | (t <= 0), t < 1
        qx = np.where(start, x1, np.where(between, x1 + t * dx, x2))
        qy = np.where(start, y1, np.where(between, y1 + t * dy, y2))
        return np.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))


def name_ranks(names: pa.Array) -> np.ndarray:
    """Numbers in the order of the names, nulls last."""
    coded = names.dictionary_encode()
    rank = np.empty(len(coded.dictionary) + 1, np.int64)
    rank[pc.array_sort_indices(coded.dictionary).to_numpy()] = np.arange(len(coded.dictionary))
    rank[-1] = len(coded.dictionary)
    return rank[coded.indices.fill_null(len(coded.dictionary)).to_numpy()]


def nearest_of(edges: pa.Array, x: pa.Array, y: pa.Array) -> pa.Array:
    """struct<d, null_name, name> of the nearest edge in each point's list of struct<name, x1, y1, x2, y2>.

    Of equally near ones it is that with the smallest name, nulls last.  A
    point without edges gets null.
    """
    sizes = pc.list_value_length(edges).fill_null(0).to_numpy(zero_copy_only=False)
    found = np.flatnonzero(sizes)
    place = np.full(len(sizes), -1)
    flat = edges.flatten()
    names, d = pc.struct_field(flat, "name"), np.zeros(len(flat))
    if len(found):
        owner = np.repeat(np.arange(len(sizes)), sizes)
        px, py = (c.to_numpy(zero_copy_only=False)[owner] for c in (x, y))
        d = distances(px, py, *(pc.struct_field(flat, c).to_numpy(zero_copy_only=False) for c in ("x1", "y1", "x2", "y2")))
        least = np.repeat(np.fmin.reduceat(d, (np.cumsum(sizes) - sizes)[found]), sizes[found])
        near = np.flatnonzero((d == least) | np.isnan(least))
        near = near[np.lexsort((name_ranks(names.take(pa.array(near))), owner[near]))]
        place[found] = near[np.unique(owner[near], return_index=True)[1]]
    missing = place < 0
    chosen = pa.array(place, mask=missing)
    name = names.take(chosen)
    return pa.StructArray.from_arrays([pa.array(d).take(chosen), name.is_null(), name], ["d", "null_name", "name"],
                                      mask=pa.array(missing))
