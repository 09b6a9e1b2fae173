"""Count hashed keys across a corpus using a packed format that shuffles about five bytes per key.

Each shard of texts emits each distinct key once to that key's bucket. A bucket returns counts only
for keys that occur more than once. Keys in a bucket share their high bits, so only the low 32 bits
are shuffled. Colliding keys are counted together, which can add candidates but never drops any.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallycast.llm.kernels.arrays import find_equal_runs
from tallycast.llm.kernels.text import byte_lengths, concat_text_bytes

# A cell is a small group of texts within a shard. Its ID fits in one byte.
CELLS_PER_SHARD = 256

KEY_COUNT_SCHEMA = (
    "bucket bigint, shard bigint, keys binary, counts binary, cells binary"
)
KEY_LOOKUP_SCHEMA = (
    "shard bigint, bucket bigint, keys binary, commonness binary, leaders binary"
)


def count_shard_keys(
    shard: pa.Table, hashes: np.ndarray, rows: np.ndarray, n_buckets: int
) -> pa.Table:
    """Return one row per bucket with the distinct keys in ``hashes``, their counts and the first cell of each."""
    keys = _keys(hashes, n_buckets)
    order = np.argsort(keys)
    keys = keys[order]
    starts, counts = find_equal_runs(keys)
    cells = np.minimum.reduceat(
        shard["cell"].to_numpy().astype(np.uint8)[rows][order], starts
    )
    keys = keys[starts]
    counts = np.minimum(counts, 0xFFFF).astype(np.uint16)
    packed = _pack(
        "bucket", keys >> 32, keys=keys.astype(np.uint32), counts=counts, cells=cells
    )
    return packed.add_column(1, "shard", pa.repeat(shard["shard"][0], len(packed)))


def answer_bucket(tallies: pa.Table) -> pa.Table:
    """Aggregate a bucket's partial counts into one lookup row per shard.

    Each row lists the shard's keys that occur at least twice in the corpus, with ``ceil(log2(count))``
    in ``commonness`` and the first cell containing the key in ``leaders``.
    """
    keys = _unpack(tallies["keys"], np.uint32)
    sorted_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    starts, n_shards = find_equal_runs(sorted_keys >> 32)
    shards = np.repeat(tallies["shard"].to_numpy(), byte_lengths(tallies["cells"]))[
        order
    ]
    totals = np.add.reduceat(
        _unpack(tallies["counts"], np.uint16)[order], starts, dtype=np.int64
    )
    leaders = np.minimum.reduceat(
        shards * CELLS_PER_SHARD + _unpack(tallies["cells"], np.uint8)[order], starts
    )

    key_ids = np.repeat(np.arange(len(starts)), n_shards)
    duplicates = np.flatnonzero(totals[key_ids] > 1)
    duplicates = duplicates[
        np.argsort(
            shards[duplicates] << 32 | leaders[key_ids[duplicates]].astype(np.uint32)
        )
    ]
    packed = _pack(
        "shard",
        shards[duplicates],
        keys=keys[order[duplicates]],
        commonness=np.ceil(np.log2(totals[key_ids[duplicates]])).astype(np.uint8),
        leaders=leaders[key_ids[duplicates]].astype(np.uint32),
    )
    return packed.add_column(1, "bucket", pa.repeat(tallies["bucket"][0], len(packed)))


def lookup_key_counts(
    lookup: pa.Table, hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``ceil(log2(count))`` and the leader (first cell) for each hash. Both are 0 if it occurs only once."""
    log_counts = np.zeros(len(hashes), np.uint8)
    leaders = np.zeros(len(hashes), np.int64)
    if len(lookup):
        buckets = np.repeat(
            lookup["bucket"].to_numpy(), byte_lengths(lookup["commonness"])
        )
        lookup_keys = pa.array(buckets << 32 | _unpack(lookup["keys"], np.uint32))
        indices = (
            pc.index_in(pa.array(_keys(hashes, n_buckets)), lookup_keys)
            .fill_null(-1)
            .to_numpy()
        )
        matched = np.flatnonzero(indices >= 0)
        log_counts[matched] = _unpack(lookup["commonness"], np.uint8)[indices[matched]]
        leaders[matched] = _unpack(lookup["leaders"], np.uint32)[indices[matched]]
    return log_counts, leaders


def _keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build 64-bit keys with the bucket ID in the high half and the hash's low 32 bits in the low half."""
    return (
        (hashes >> 32) * np.uint64(n_buckets) >> 32 << 32 | hashes & 0xFFFFFFFF
    ).view(np.int64)


def _pack(group_col: str, group_ids: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Pack each run of equal ``group_ids`` into one row, serializing each column's slice to bytes."""
    starts, _ = find_equal_runs(group_ids)
    runs = list(pairwise([*starts, len(group_ids)]))
    blobs = {
        key: pa.array([values[a:b].tobytes() for a, b in runs], pa.binary())
        for key, values in columns.items()
    }
    return pa.table({group_col: group_ids[starts], **blobs})


def _unpack(blobs: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(concat_text_bytes(blobs)[0], dtype)
