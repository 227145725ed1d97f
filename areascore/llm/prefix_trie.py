"""Build a prefix trie over conversations to measure the savings from prefix sharing.

Turns are hashed map-side and grouped into blocks with a fixed number of turns. Conversations are
grouped by their successive blocks. Sibling blocks (those with the same prefix) can share nodes only
if their first turn matches, so only those blocks are split into individual turns. A *segment* is
either one such turn or a whole block: a chain of nodes with the same member conversations.

A prefix is identified by the sum of its blocks' 128-bit digests, each of which includes the block's
position. Every metric is therefore a running sum within a conversation or an aggregate over
members, and the number of passes is independent of the depth of the trie.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from areascore.operators.joins import lookup_join
from areascore.runtime.scratch import materialize

DIGEST_FIELDS = ("high", "low")
# Wide enough to sum 64-bit hashes exactly.
WIDE_DECIMAL_TYPE = "decimal(38,0)"
# Each section covers at most 2 ** SECTION_BITS turn numbers of a conversation, or ids of a node.
SECTION_BITS = 12
ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by their minimum member id (``conv_id``) and ``depth``.

    Attributes:
        nodes: One row per node, with ``parent_conv_id`` (null for the root), ``n_convs`` (member
            count), ``n_children`` and the subtree totals ``n_leaves`` and ``saved_tokens``. Each
            node saves the length of its last text in code points, multiplied by ``n_convs - 1``.
        ends: The terminal node of each conversation, with the conversation id in ``member``.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the conversation ids ending at each.

        Ids are sorted ascending and comma-joined in parallel, in bounded sections. SHA-256 is
        sequential, so a node's sections then stream through a single task, one batch at a time.
        """
        node_key = ["conv_id", "depth"]
        member_ids = F.array_join(
            F.sort_array(F.collect_list("member")).cast("array<string>"), ","
        )
        sections = self.ends.groupBy(*node_key, _section_id("member")).agg(
            member_ids.alias("members")
        )
        ordered = sections.repartition(*node_key).sortWithinPartitions(
            *node_key, "section"
        )
        digests = ordered.mapInArrow(
            _digest_ids, "conv_id long, depth long, ends_sha256 string"
        )
        return self.nodes.join(digests, node_key, "left").fillna(
            {"ends_sha256": sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, *, block_turns: int = 4
) -> PrefixTrie:
    """Build a trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conversations`` may supply additional ids; those without turns end at the root.
    ``block_turns`` affects performance but not the result.

    A null role or text is treated as empty, and texts are never truncated. Null turn numbers sort
    first, and ties on turn number are broken by digest. Duplicate rows count as repeated turns.
    Rows with a null id are dropped and other columns are ignored. If there are no conversations,
    the trie has no nodes.
    """
    if block_turns < 1:
        raise ValueError(f"a block needs at least one turn, not {block_turns}")
    ids = turns.select("conv_id")
    ids = ids if conversations is None else ids.union(conversations.select("conv_id"))
    distinct_ids = ids.select(F.col("conv_id").cast("long")).dropna().distinct()
    root = {
        "node": _build_digest(lambda _: F.lit(0)),
        "depth": F.lit(0),
        "chars": F.array(F.lit(0)),
    }
    non_root_steps = _split_into_segments(_build_turn_blocks(turns, block_turns))
    steps = materialize(
        non_root_steps.unionByName(
            distinct_ids.withColumns(root), allowMissingColumns=True
        )
    )

    segments = _aggregate_segments(steps)
    steps = _with_owned_totals(steps, segments)
    node_keys = segments.select(
        "node", F.col("owner").alias("conv_id"), _last_depth().alias("depth")
    )
    last_steps = steps.filter("is_last").select(
        "node", F.col("conv_id").alias("member")
    )
    ends = lookup_join(last_steps, node_keys, ["node"]).select(
        "conv_id", "depth", "member"
    )
    return PrefixTrie(_expand_segments_to_nodes(segments, steps), ends)


def _build_turn_blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """Split conversations into blocks with a start ``depth``, ``turns`` and preceding ``prefix``."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    hashes = (
        F.xxhash64(F.lit(field), role, text).alias(field) for field in DIGEST_FIELDS
    )
    turn_digest = F.struct(*hashes, F.length(text).alias("chars")).alias("said")
    key_columns = (F.col(name).cast("long") for name in ("conv_id", "turn"))
    digests = materialize(
        turns.select(*key_columns, turn_digest).dropna(subset="conv_id")
    )

    indexed = _with_prefix_sums(digests, ["turn", "said"], {"place": F.lit(1)})
    depth = (F.col("place") - F.col("place") % block_turns + 1).alias("depth")
    sorted_turns = F.sort_array(F.collect_list(F.struct("place", "said")))["said"]
    blocks = materialize(
        indexed.groupBy("conv_id", depth).agg(sorted_turns.alias("turns"))
    )

    block_hashes = {
        field: _block_hash(field, F.col("turns")) for field in DIGEST_FIELDS
    }
    prefix_sums = _with_prefix_sums(blocks, ["depth"], block_hashes)
    return materialize(
        prefix_sums.select(*blocks.columns, _build_digest(F.col).alias("prefix"))
    )


def _split_into_segments(blocks: DataFrame) -> DataFrame:
    """Split blocks into segments with a last ``node``, ``parent``, start ``depth`` and ``chars``."""

    def hash_prefix(n_turns: Column) -> Column:
        leading_turns = F.slice("turns", 1, n_turns)
        prefix = F.col("prefix")
        extended = _build_digest(
            lambda field: prefix[field] + _block_hash(field, leading_turns)
        )
        return F.when(n_turns > 0, extended).otherwise(prefix)

    size = F.size("turns")
    keyed_blocks = blocks.withColumn("opening", hash_prefix(F.lit(1)))
    distinct = keyed_blocks.select("opening", hash_prefix(size)).distinct()
    branching = (
        distinct.groupBy("opening")
        .agg((F.count("*") > 1).alias("forks"))
        .filter("forks")
    )
    n_turns = F.when(F.col("forks"), 1).otherwise(size)
    offset = F.col("skipped")
    exploded = lookup_join(keyed_blocks, branching, ["opening"], "left").withColumn(
        "skipped", F.explode(F.sequence(F.lit(0), size - 1, n_turns))
    )
    return exploded.select(
        "conv_id",
        hash_prefix(offset + n_turns).alias("node"),
        hash_prefix(offset).alias("parent"),
        (F.col("depth") + offset).alias("depth"),
        F.slice(F.col("turns.chars"), offset + 1, n_turns).alias("chars"),
    )


def _aggregate_segments(steps: DataFrame) -> DataFrame:
    """Return distinct segments with ``n_convs``, minimum member id and last node's child count."""
    member_aggs = F.count("*").alias("n_convs"), F.min("conv_id").alias("owner")
    segments = steps.groupBy("node", "parent", "depth", "chars").agg(*member_aggs)
    child_counts = segments.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    return materialize(
        segments.join(child_counts, "node", "left").fillna({"n_children": 0})
    )


def _with_owned_totals(steps: DataFrame, segments: DataFrame) -> DataFrame:
    """For each step, sum ``leaves`` and ``saved`` over the later segments its conversation owns.

    Each descendant segment is owned by exactly one of a node's members, so summing over the members
    gives the subtree totals.
    """
    owned = segments.select(
        F.col("owner").alias("conv_id"),
        "depth",
        (F.col("n_children") == 0).cast("long").alias("own_leaves"),
        _chars_saved(F.col("chars")).alias("own_saved"),
    )
    joined = steps.select("conv_id", "depth", "node").join(
        owned, ["conv_id", "depth"], "left"
    )
    with_height = materialize(joined.withColumn("height", -F.col("depth")))
    metrics = {
        "leaves": F.col("own_leaves"),
        "saved": F.col("own_saved"),
        "n_later": F.lit(1),
    }
    suffix_sums = _with_prefix_sums(with_height, ["height"], metrics)
    is_last = (F.col("n_later") == 0).alias("is_last")
    return materialize(
        suffix_sums.select("conv_id", "node", "leaves", "saved", is_last)
    )


def _expand_segments_to_nodes(segments: DataFrame, steps: DataFrame) -> DataFrame:
    """Explode each segment into one row per node; the exploded rows need no further grouping."""
    subtree_totals = steps.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("leaves", "saved"))
    )
    # A single-member parent has the same conv_id as its child, so it needs no lookup.
    parent_owners = (
        segments.filter(F.col("n_convs") > 1)
        .select("node", "owner")
        .toDF("parent", "elder")
    )
    enriched = lookup_join(segments, parent_owners, ["parent"], "left").join(
        subtree_totals, "node"
    )
    offset, size = F.col("place"), F.size("chars")
    parent = F.when(offset > 0, F.col("owner")).otherwise(F.coalesce("elder", "owner"))
    return enriched.withColumn(
        "place", F.explode(F.sequence(F.lit(0), size - 1))
    ).select(
        F.col("owner").alias("conv_id"),
        (F.col("depth") + offset).alias("depth"),
        F.when(F.col("depth") > 0, parent).alias("parent_conv_id"),
        "n_convs",
        F.when(offset == size - 1, F.col("n_children"))
        .otherwise(1)
        .alias("n_children"),
        (F.col("leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        (F.col("saved") + _chars_saved(F.slice("chars", offset + 1, size))).alias(
            "saved_tokens"
        ),
    )


def _with_prefix_sums(
    rows: DataFrame, order: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Add an exclusive prefix sum of each column in ``values``, partitioned by conversation.

    Long conversations are summed per section, then offset by the totals of the preceding sections.
    """
    frame = Window.unboundedPreceding, -1
    section_window = (
        Window.partitionBy("conv_id", "section").orderBy(*order).rowsBetween(*frame)
    )
    conv_window = Window.partitionBy("conv_id").orderBy("section").rowsBetween(*frame)
    rows = rows.select("*", _section_id(order[0]))
    totals = (F.sum(value).alias(name) for name, value in values.items())
    offset_cols = {f"{name}_carried": F.sum(name).over(conv_window) for name in values}
    offsets = (
        rows.groupBy("conv_id", "section")
        .agg(*totals)
        .withColumns(offset_cols)
        .drop(*values)
    )
    offsets = offsets.dropna("all", subset=list(offset_cols))
    sums = {
        name: F.zeroifnull(F.sum(value).over(section_window))
        + F.zeroifnull(f"{name}_carried")
        for name, value in values.items()
    }
    return lookup_join(rows, offsets, ["conv_id", "section"], "left").withColumns(sums)


def _section_id(column: str) -> Column:
    return F.coalesce(F.shiftright(column, SECTION_BITS), F.lit(-(2**63))).alias(
        "section"
    )


def _block_hash(field: str, turns: Column) -> Column:
    return F.xxhash64(F.lit(field), "depth", turns).cast(WIDE_DECIMAL_TYPE)


def _build_digest(field_fn: Callable[[str], Column]) -> Column:
    return F.struct(
        *(
            field_fn(field).cast(WIDE_DECIMAL_TYPE).alias(field)
            for field in DIGEST_FIELDS
        )
    )


def _last_depth() -> Column:
    return F.col("depth") + F.size("chars") - 1


def _chars_saved(chars: Column) -> Column:
    return (F.col("n_convs") - 1) * F.aggregate(
        chars, F.lit(0).cast("long"), lambda acc, x: acc + x
    )


def _digest_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (conv_id, depth), sections in groupby(rows, key=lambda row: row[:2]):
            digest, separator = sha256(), ""
            for *_, members in sections:
                digest.update(f"{separator}{members}".encode())
                separator = ","
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    for rows in batched(iter_digests(), ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows))
