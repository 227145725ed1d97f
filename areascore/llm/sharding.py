"""Balance shards by byte size using longest-processing-time (LPT) scheduling.

Groups are processed in descending size order, and a min-heap assigns each to the least loaded shard
(Graham, 1969). The algorithm is sequential, but the loads at any point depend only on how many
groups of each size have been assigned. The sorted groups are therefore partitioned into runs, each
run's initial loads are computed from the counts per size, and the runs are processed in parallel
with one heap each. The result is identical to using a single heap for all groups.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areascore.llm.corpus import select_texts
from areascore.operators.joins import lookup_join
from areascore.operators.ranking import with_row_numbers, range_sort_with_index
from areascore.runtime.scratch import materialize


class ShardLoadHeap:
    """A min-heap of shards ordered by load, with ties broken by the lowest shard id."""

    def __init__(self, heap: Sequence[tuple[int, int]]) -> None:
        self.heap = sorted(heap)
        self._highest = self.heap[-1][0]

    def place(self, size: int) -> int:
        """Assign one group to the least loaded shard and return the shard id."""
        load, shard = self.heap[0]
        heapq.heapreplace(self.heap, (load + size, shard))
        self._highest = max(self._highest, load + size)
        return shard

    def place_many(self, size: int, count: int) -> None:
        """Apply the equivalent of ``count`` calls to :meth:`place` in logarithmic time."""
        if count > 8 * len(self.heap):
            target_load = self._level_within(size, count)
            count -= self._groups_to_reach(target_load, size)
            new_loads = (
                (load + size * _steps(load, target_load, size), shard)
                for load, shard in self.heap
            )
            self.heap = sorted(new_loads)
            self._highest = self.heap[-1][0]
        for _ in range(count):
            self.place(size)

    def _level_within(self, size: int, count: int) -> int:
        """Binary search for a near-maximal load that all shards can reach using ``count`` groups."""
        rounds = count // len(self.heap)
        low = self.heap[0][0] + rounds * size
        high = self._highest + (rounds + 1) * size
        while high - low > size:
            middle = (low + high) // 2
            if self._groups_to_reach(middle, size) <= count:
                low = middle
            else:
                high = middle
        return low

    def _groups_to_reach(self, target_load: int, size: int) -> int:
        return sum(_steps(load, target_load, size) for load, _ in self.heap)


def assign_shards(
    docs: DataFrame, n_shards: int, group: Column | None = None
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every document.

    Documents with the same ``group`` value (the text by default) share a shard; null and empty
    values form one group. A document's size is its UTF-8 byte length plus one for a separator, and
    the checksum lets a writer verify the copied text. Slots are zero-based within each shard and
    consecutive within a group. Groups of equal size are ordered by their minimum ``doc_id``.
    See :mod:`areascore.llm.corpus` for how irregular rows are handled.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    group_key = F.coalesce(
        (F.col("text") if group is None else group).cast("string"), F.lit("")
    )
    doc_metadata = select_texts(docs, F.unhex(F.md5(group_key)).alias("group")).select(
        "doc_id",
        (F.octet_length("text").cast("long") + 1).alias("size"),
        F.crc32("text").alias("text_crc32"),
        "group",
    )
    members = materialize(doc_metadata)
    groups = members.groupBy("group").agg(
        F.sum("size").alias("size"), F.min("doc_id").alias("id")
    )
    assignments = lookup_join(
        members, _assign_groups_to_shards(groups, n_shards), ["group"]
    )
    numbered = with_row_numbers(assignments, ["shard", "group", "doc_id", "text_crc32"])
    shard_offsets = numbered.groupBy("shard").agg(F.min("position").alias("first"))
    slot = (F.col("position") - F.col("first")).alias("slot")
    # Safe to broadcast: there is only one row per shard.
    with_offsets = numbered.join(F.broadcast(shard_offsets), "shard")
    return with_offsets.select("doc_id", "size", "text_crc32", "shard", slot)


def _assign_groups_to_shards(groups: DataFrame, n_shards: int) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    sorted_groups = range_sort_with_index(groups, [F.desc("size"), "id", "group"])
    heaps = _compute_initial_heaps(sorted_groups, n_shards)

    def assign_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_run, loads = None, None
        for batch in batches:
            shards = []
            for run, size in zip(batch["_run"].to_pylist(), batch["size"].to_pylist()):
                if run != current_run:
                    current_run = run
                    loads = ShardLoadHeap(heaps[run])
                shards.append(loads.place(size))
            yield pa.record_batch(
                {"group": batch["group"], "shard": pa.array(shards, pa.int32())}
            )

    runs = sorted_groups.repartitionById(max(heaps, default=0) + 1, "_run")
    sorted_runs = runs.sortWithinPartitions("_run", "_row")
    return materialize(sorted_runs.mapInArrow(assign_groups, "group binary, shard int"))


def _compute_initial_heaps(
    sorted_groups: DataFrame, n_shards: int
) -> dict[int, list[tuple[int, int]]]:
    """Compute the heap state at the start of each run.

    Streams one row per (run, size) to the driver. Groups totalling ``b`` bytes have fewer than
    ``sqrt(2 * b)`` distinct sizes, regardless of the number of groups.
    """
    counts = materialize(sorted_groups.groupBy("_run", "size").count()).orderBy(
        "_run", F.desc("size")
    )
    loads = ShardLoadHeap([(0, shard) for shard in range(n_shards)])
    heaps = {}
    for run, rows in groupby(
        counts.toLocalIterator(prefetchPartitions=True), itemgetter(0)
    ):
        heaps[run] = list(loads.heap)
        for _, size, count in rows:
            loads.place_many(size, count)
    return heaps


def _steps(load: int, target_load: int, size: int) -> int:
    return max(0, -((load - target_load) // size))
