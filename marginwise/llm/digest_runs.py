"""Merge sorted runs of digests with a binomial tree reduction.

A single tree would collect every digest on one node. Instead, each digest range has its own tree
with a different root, and all trees are reduced in parallel. Node ids are written in base
``radix``. In each round, nodes whose ids differ in one digit exchange slices of their runs and
merge the slices they receive. After the last round, every node holds one fully merged range.

A run has one entry per digest, so a node sends one entry per text regardless of duplicate count.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from marginwise.workers import Batches, map_batches

# Big-endian, so that a bytewise sort groups equal texts and puts the preferred row first.
_ENTRY_DTYPE = np.dtype(
    [
        ("digest", "V32"),
        ("length", ">u4"),
        ("no_id", "?"),
        ("rank", ">u8"),
        ("row", ">i8"),
        ("size", ">i8"),
    ]
)
# XOR masks that map a signed id to an unsigned rank in which the preferred id sorts first.
_RANK_XOR_MASKS = {"smallest": np.uint64(1 << 63), "largest": np.uint64((1 << 63) - 1)}

_SLICE_SCHEMA = pa.schema({"node": pa.int64(), "run": pa.binary()})
_GROUP_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "keep_id": pa.int64(),
        "keep_row": pa.int64(),
        "group_size": pa.int64(),
    }
)


@dataclass(frozen=True)
class MergeTopology:
    """Topology of a tree merge across ``radix ** rounds`` nodes."""

    radix: int
    rounds: int

    @classmethod
    def spanning(cls, num_nodes: int, fan_in: int) -> MergeTopology:
        """Plan the fewest rounds that span ``num_nodes``, with at most ``fan_in`` runs per merge."""
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        rounds = max(math.ceil(math.log(num_nodes, fan_in)), 1)
        return cls(min(math.ceil(num_nodes ** (1 / rounds)), fan_in), rounds)

    @property
    def nodes(self) -> int:
        return self.radix**self.rounds

    def deal(self, run: np.ndarray, node: int, round_number: int) -> pa.RecordBatch:
        """Partition a node's run into one slice per target node for the given round."""
        prefixes = np.ascontiguousarray(run["digest"]).view(">u4")[::8].astype(np.int64)
        stride = self.radix ** (self.rounds - 1 - round_number)
        digits = (prefixes * self.nodes >> 32) // stride % self.radix
        targets = node + (digits - node // stride % self.radix) * stride
        unique_targets, starts = np.unique(targets, return_index=True)
        slices = [part.tobytes() for part in np.split(run, starts[1:])]
        return pa.record_batch([unique_targets, slices], schema=_SLICE_SCHEMA)


def find_duplicate_digests(
    entries: DataFrame, topology: MergeTopology, keep: str
) -> DataFrame:
    """Return the digests that occur more than once.

    ``entries`` must have ``digest``, ``length``, ``doc_id`` and ``row`` columns. Each result has
    its ``group_size`` and the ``keep_id`` and ``keep_row`` of the row with the smallest or largest
    id. Entries are merged only if both the full 256-bit digest and the text length match.
    """
    if keep not in _RANK_XOR_MASKS:
        raise ValueError(f"keep must be one of {sorted(_RANK_XOR_MASKS)}")
    xor_mask = _RANK_XOR_MASKS[keep]

    def build_initial_runs(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            serialized = _serialize_entries(batch, xor_mask)
            yield topology.deal(
                _merge_sorted_runs([serialized]),
                zlib.crc32(serialized) % topology.nodes,
                0,
            )

    def make_merge_step(round_number: int) -> Callable[..., pa.Table]:
        def merge_and_partition(
            key: tuple[pa.Scalar, ...], slices: pa.Table
        ) -> pa.Table:
            run = _merge_sorted_runs(slices["run"].to_pylist())
            return pa.table(topology.deal(run, key[0].as_py(), round_number))

        return merge_and_partition

    def finalize_groups(slices: pa.Table) -> pa.Table:
        run = _merge_sorted_runs(slices["run"].to_pylist())
        return _build_group_table(run[run["size"] > 1], xor_mask)

    slices = map_batches(entries, build_initial_runs, _SLICE_SCHEMA)
    for round_number in range(1, topology.rounds):
        slices = slices.groupBy("node").applyInArrow(
            make_merge_step(round_number), slices.schema
        )
    return slices.groupBy("node").applyInArrow(
        finalize_groups, from_arrow_schema(_GROUP_SCHEMA)
    )


def _serialize_entries(batch: pa.RecordBatch, xor_mask: np.uint64) -> bytes:
    entries = np.empty(len(batch), _ENTRY_DTYPE)
    entries["digest"] = np.frombuffer(b"".join(batch["digest"].to_pylist()), "V32")
    entries["length"] = batch["length"].to_numpy()
    entries["no_id"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    entries["rank"] = batch["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ xor_mask
    entries["row"] = batch["row"].to_numpy()
    entries["size"] = 1
    return entries.tobytes()


def _merge_sorted_runs(runs: Iterable[bytes]) -> np.ndarray:
    """Return one sorted run with one entry per text. The stable sort exploits presorted runs."""
    packed = np.frombuffer(b"".join(runs), f"S{_ENTRY_DTYPE.itemsize}")
    entries = np.sort(packed, kind="stable").view(_ENTRY_DTYPE)
    digests = entries["digest"]
    lengths = entries["length"]
    is_new_group = (digests[1:] != digests[:-1]) | (lengths[1:] != lengths[:-1])
    starts = np.flatnonzero(np.append(True, is_new_group))
    merged = entries[starts]
    merged["size"] = np.add.reduceat(entries["size"], starts)
    return merged


def _build_group_table(run: np.ndarray, xor_mask: np.uint64) -> pa.Table:
    keep_ids = pa.array(
        (run["rank"] ^ xor_mask).view(np.int64), mask=run["no_id"].copy()
    )
    int_columns = [run[name].astype(np.int64) for name in ("row", "size")]
    return pa.table(
        [run["digest"].tolist(), keep_ids, *int_columns], schema=_GROUP_SCHEMA
    )
