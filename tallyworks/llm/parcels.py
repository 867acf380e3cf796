"""Pack ``(doc_id, value)`` pairs into arrays for large shuffles, with one row per task and target.

This halves the shuffle size compared with one row per pair, and Spark does not have to sort the
individual pairs.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.words import SECOND_HASH_BASE

PACKED_BATCH_SCHEMA = "target long, doc_ids array<long>, values array<long>"


def pack_by_target(
    targets: np.ndarray, doc_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack the ids and values into one row per target partition."""
    order = np.argsort(targets, kind="stable")
    columns = collect_lists_by_key(targets[order], doc_ids[order], values[order])
    return pa.record_batch(columns, ["target", "doc_ids", "values"])


def unpack(packed_rows: pa.Table) -> list[np.ndarray]:
    """Flatten packed rows into an array of ids and an array of values."""
    return [
        pc.list_flatten(packed_rows[name]).to_numpy() for name in ("doc_ids", "values")
    ]


def hash_partition(keys: np.ndarray, n_partitions: int) -> np.ndarray:
    """Map each 64-bit key to a partition, distributing evenly even if the keys follow a pattern."""
    return (keys.view(np.uint64) * SECOND_HASH_BASE >> 32).view(np.int64) % n_partitions


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def collect_lists_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """Return the distinct keys and each column as one list per key. ``keys`` must be sorted."""
    starts = np.flatnonzero(run_start_mask(keys))
    offsets = pa.array(np.r_[starts, len(keys)], pa.int32())
    return [
        pa.array(keys[starts]),
        *(pa.ListArray.from_arrays(offsets, c) for c in columns),
    ]
