"""Carrying blocks of records (:mod:`areascore.llm.blocks`) to any number of shards, and back.

If every sender addressed every shard, the number of blocks would grow with the square of the data
while each shrank to a single record. So a sender cuts its keys into a bounded number of ranges. If
those are coarser than the shards, each range has several *relays*. A relay merges the blocks of some
senders, which are about as large as one sender's data together, and cuts the result again.

Every hop thus has as many groups as there are shards, all of bounded size, and a frequent key is
merged on its way. With a fan-out of 1024, two hops reach a million shards and three a billion.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from areascore.llm.blocks import (
    BLOCK_SCHEMA,
    lookup_blocks,
    gather,
    coalesce_batches,
    scatter,
    scatter_unsorted,
    sum_by_key,
)
from areascore.runtime.limits import SHUFFLE_PARTITIONS

# Merges a relay's blocks and repartitions them into the given number of ranges of the full key space.
RepartitionFn = Callable[[pa.Table, int], pa.RecordBatch]


@dataclass(frozen=True)
class Route:
    """A shuffle plan: the number of key ``ranges`` per hop. The last hop's ranges are the shards."""

    ranges: tuple[int, ...]

    @classmethod
    def to(cls, min_shards: int, fan_out: int) -> "Route":
        """Plan the fewest hops to at least ``min_shards``, with up to ``fan_out`` blocks per sender."""
        n_relays = math.ceil(min_shards / fan_out)
        first_hop_ranges = math.ceil(min_shards / n_relays)
        relay_ranges = cls.to(n_relays, fan_out).ranges if n_relays > 1 else ()
        return cls((first_hop_ranges, *(first_hop_ranges * n for n in relay_ranges)))

    @property
    def n_ranges(self) -> int:
        """The number of key ranges at the first hop."""
        return self.ranges[0]

    @property
    def n_shards(self) -> int:
        return self.ranges[-1]

    @property
    def onward(self) -> "Route | None":
        """The remaining route after the first hop, or ``None`` for a single-hop route."""
        return Route(self.ranges[1:]) if len(self.ranges) > 1 else None

    def grouped(self, blocks: DataFrame, key: str) -> GroupedData:
        """Group by ``key`` with at least one partition per shard to keep task size bounded."""
        needs_repartition = SHUFFLE_PARTITIONS.get(blocks.sparkSession) < self.n_shards
        return (
            blocks.repartition(self.n_shards, key) if needs_repartition else blocks
        ).groupBy(key)

    def at_relays(self, blocks: DataFrame, sender_id: Column) -> GroupedData:
        """Group blocks by relay, assigning each range's senders to its relays round-robin."""
        n_relays = self.n_shards // self.n_ranges
        relay = F.col("shard").cast("long") * n_relays + F.pmod(sender_id, n_relays)
        return self.grouped(blocks.withColumn("relay", relay), "relay")


def shuffle_blocks(
    blocks: DataFrame, route: Route, repartition_fn: RepartitionFn
) -> DataFrame:
    """Shuffle blocks partitioned for the first hop into blocks partitioned by shard."""
    # A retried task may batch the same records into different blocks, so route by partition id.
    sender_id = F.spark_partition_id()
    while next_route := route.onward:
        blocks = _forward_blocks(
            route.at_relays(blocks, sender_id), next_route.n_ranges, repartition_fn
        )
        route, sender_id = next_route, F.col("sender")
    return blocks


def shuffle_and_sum(blocks: DataFrame, route: Route, n_values: int) -> DataFrame:
    """Run :func:`shuffle_blocks` on scattered blocks, summing values by key at each relay."""
    return shuffle_blocks(
        blocks, route, partial(_sum_and_repartition, n_values=n_values)
    )


def shuffle_rows_to_blocks(df: DataFrame, route: Route) -> DataFrame:
    """Shuffle rows into per-shard blocks. The first column is the key and the rest are values."""
    n_ranges = route.n_ranges

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            keys, *values = (column.to_numpy() for column in batch.columns)
            yield scatter_unsorted(keys.view(np.uint64), values, n_ranges)

    return shuffle_and_sum(
        df.mapInArrow(encode_blocks, BLOCK_SCHEMA), route, len(df.columns) - 1
    )


def build_lookup_requests(
    senders: DataFrame, extract_keys: Callable[[bytes], np.ndarray], route: Route
) -> DataFrame:
    """Build request blocks of sorted lookup keys for each (``sender``, ``block``) row."""
    n_ranges = route.n_ranges

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sender, block in zip(*batch.columns):
                yield scatter(extract_keys(block.as_py()), [], n_ranges, sender.as_py())

    return senders.select("sender", "block").mapInArrow(build_requests, BLOCK_SCHEMA)


def lookup_values(
    requests: DataFrame, entries: DataFrame, route: Route, n_values: int
) -> DataFrame:
    """Return a block of values for each block of requested keys, addressed to the same sender.

    A key's values are summed over the already shuffled ``entries``; missing keys yield zero. Relays
    deduplicate their senders' keys, so requests for a key in any group are bounded by the fan-out.
    """

    def lookup_in_entries(request_blocks: pa.Table, entry_blocks: pa.Table) -> pa.Table:
        return lookup_blocks(request_blocks, *sum_by_key(entry_blocks, n_values))

    def lookup_in_responses(request_blocks: pa.Table, responses: pa.Table) -> pa.Table:
        return lookup_blocks(
            request_blocks.drop_columns("relay"),
            *sum_by_key(request_blocks, 0),
            *gather(responses),
        )

    if not (next_route := route.onward):
        by_shard = route.grouped(requests, "shard").cogroup(
            route.grouped(entries, "shard")
        )
        return by_shard.applyInArrow(lookup_in_entries, BLOCK_SCHEMA)
    relays = route.at_relays(requests, F.xxhash64("sender"))
    merged_requests = _forward_blocks(
        relays, next_route.n_ranges, partial(_sum_and_repartition, n_values=0)
    )
    responses = route.grouped(
        lookup_values(merged_requests, entries, next_route, n_values), "sender"
    )
    return relays.cogroup(responses).applyInArrow(lookup_in_responses, BLOCK_SCHEMA)


def _forward_blocks(
    relays: GroupedData, n_ranges: int, repartition_fn: RepartitionFn
) -> DataFrame:
    def forward(received: pa.Table) -> pa.Table:
        blocks = repartition_fn(received, n_ranges)
        sender = pa.repeat(received["relay"][0], len(blocks))
        return pa.table(
            {"shard": blocks["shard"], "sender": sender, "block": blocks["block"]}
        )

    return relays.applyInArrow(forward, BLOCK_SCHEMA)


def _sum_and_repartition(
    received: pa.Table, n_ranges: int, n_values: int
) -> pa.RecordBatch:
    keys, *values = sum_by_key(received, n_values)
    return scatter(keys, values, n_ranges)
