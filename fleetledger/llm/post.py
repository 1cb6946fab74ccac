"""All-to-all exchange of packed arrays between numbered partitions, using few shuffle rows.

One row per sender and recipient would grow quadratically with the partition count, and at a million partitions each
row would hold a single entry, so messages are batched into bundles. With many partitions the shuffle has two stages:
a sender writes one bundle per group of recipients, and a relay for each pair of sender and recipient groups rebundles
the messages by recipient. Each task then handles about sqrt(partitions) bundles, and individual messages are never
materialized as Python objects.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame

from fleetledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    iter_runs,
)
from fleetledger.llm.tasks import group_by_partition_id

BUNDLE_SCHEMA = "stop int, addresses binary, entries binary"

# Up to this many partitions exchange messages directly, which avoids the relay shuffle.
_DIRECT_STATIONS = 4096


def _pack_entries(entries: np.ndarray) -> bytes:
    """Serialize entries as byte planes (all first bytes, then all second, ...) so near-constant bytes compress well."""
    return (
        np.ascontiguousarray(entries)
        .view(np.uint8)
        .reshape(len(entries), -1)
        .T.tobytes()
    )


def _unpack_entries(packed: pa.ChunkedArray, kind: DTypeLike) -> np.ndarray:
    itemsize = np.dtype(kind).itemsize
    bundle_planes = (
        np.frombuffer(bundle, np.uint8).reshape(itemsize, -1)
        for bundle in packed.to_pylist()
    )
    return np.frombuffer(b"".join(planes.T.tobytes() for planes in bundle_planes), kind)


class Letters(NamedTuple):
    """A columnar batch of messages.

    Message ``n`` goes from ``senders[n]`` to ``recipients[n]`` and holds the next ``sizes[n]`` items of ``entries``.
    """

    senders: np.ndarray
    recipients: np.ndarray
    sizes: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, sender: int, recipients: np.ndarray, entries: np.ndarray) -> "Letters":
        """Build one message per recipient. Expects one recipient per entry, with entries sorted by recipient."""
        starts = run_starts(recipients)
        sizes = np.diff(starts, append=len(entries))
        return cls(
            np.full(len(starts), sender),
            recipients[starts].astype(np.int64),
            sizes,
            entries,
        )

    @classmethod
    def unbundled(cls, bundles: pa.Table, kind: DTypeLike) -> "Letters":
        return cls(
            *_unpack_entries(bundles["addresses"], ("<i4", 3)).T.astype(np.int64),
            _unpack_entries(bundles["entries"], kind)
        )

    def replies(self, sizes: np.ndarray, entries: np.ndarray) -> "Letters":
        """Build a reply of ``sizes[n]`` entries to each message ``n``, omitting empty replies."""
        return Letters(
            self.recipients[sizes > 0],
            self.senders[sizes > 0],
            sizes[sizes > 0],
            entries,
        )

    def by_sender(self) -> "Letters":
        return self._sorted_by(self.senders)

    def bundled(self, next_hops: np.ndarray) -> pa.Table:
        """Serialize the messages into one row per distinct next hop."""
        messages = self._sorted_by(next_hops)
        next_hops = np.sort(next_hops)
        headers = np.stack(messages[:3], axis=1).astype("<i4")
        offsets = lengths_to_offsets(messages.sizes)
        runs = list(iter_runs(next_hops))
        payloads = [
            _pack_entries(messages.entries[offsets[run.start] : offsets[run.stop]])
            for run in runs
        ]
        return pa.table(
            {
                "stop": pa.array(next_hops[run_starts(next_hops)], pa.int32()),
                "addresses": pa.array(
                    [_pack_entries(headers[run]) for run in runs], pa.binary()
                ),
                "entries": pa.array(payloads, pa.binary()),
            }
        )

    def _sorted_by(self, keys: np.ndarray) -> "Letters":
        if (keys[:-1] <= keys[1:]).all():
            return self
        order = np.argsort(keys, kind="stable")
        entries = self.entries[
            concat_ranges(lengths_to_offsets(self.sizes)[order], self.sizes[order])
        ]
        return Letters(
            self.senders[order], self.recipients[order], self.sizes[order], entries
        )


@dataclass(frozen=True)
class Post:
    """Routes messages between groups of ``district`` consecutive partitions; a group size of 1 disables relaying."""

    district: int

    @classmethod
    def between(cls, n_partitions: int) -> "Post":
        return cls(
            1 if n_partitions <= _DIRECT_STATIONS else math.isqrt(n_partitions - 1) + 1
        )

    def dispatch(self, messages: Letters) -> pa.Table:
        """Bundle one partition's outgoing messages by first hop. Runs on executors."""
        group_size = self.district
        return messages.bundled(
            messages.recipients // group_size * group_size
            + messages.senders // group_size % group_size
        )


def delivered(bundles: DataFrame, router: Post, kind: DTypeLike) -> DataFrame:
    """Relay dispatched bundles, if needed, so that ``stop`` is the final recipient. ``kind`` is the entry dtype."""
    if router.district == 1:
        return bundles

    def rebundle_by_recipient(incoming: pa.Table) -> pa.Table:
        messages = Letters.unbundled(incoming, kind)
        return messages.bundled(messages.recipients)

    return group_by_partition_id(bundles, "stop", router.district**2).applyInArrow(
        rebundle_by_recipient, BUNDLE_SCHEMA
    )
