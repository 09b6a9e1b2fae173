"""Collect consecutive rows with the same key into arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def fold_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of equal keys in each batch's first column, collecting the other columns into arrays."""
    for batch in batches:
        keys, *value_cols = batch.columns
        runs = pc.run_end_encode(keys)
        offsets = pa.array(np.append(0, runs.run_ends), pa.int32())
        arrays = (pa.ListArray.from_arrays(offsets, column) for column in value_cols)
        yield pa.record_batch([runs.values, *arrays], names=batch.schema.names)
