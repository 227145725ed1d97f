"""Build the suffix array and permuted longest common prefix (PLCP) array of one shard.

Suffixes are sorted with SA-IS induced sorting (Nong, Zhang and Chan, 2009). Its passes normally
process one suffix at a time, but all suffixes up to the first empty slot can be batched and
vectorized with numpy. The PLCP array is derived from the irreducible LCP values (Kärkkäinen,
Manzini and Puglisi, 2009).
"""

import numpy as np

# All bits are set, so a bitwise OR with this value marks a slot or key as empty.
EMPTY = -1
BATCH_BITS = 15
# In a run of one symbol each suffix induces the next, giving batches too small to vectorize.
MIN_BATCH_SIZE = 64
BOUNDARY_FLAG = np.array([True])
WORD_BYTES = 8


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic suffix order."""
    symbols = np.zeros(len(data) + 1, np.int16)
    symbols[:-1] = data
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def build_plcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its suffix array predecessor, in text order."""
    size = len(data)
    previous = np.full(size, size, np.int32)
    previous[suffixes[1:]] = suffixes[:-1]
    # If both suffixes are preceded by the same byte, then PLCP[i] = PLCP[i - 1] - 1.
    is_reducible = (
        (previous > 0) & (previous < size) & (np.roll(data, 1) == data[previous - 1])
    )
    is_reducible[:1] = False
    positions = np.flatnonzero(~is_reducible).astype(np.int32)
    match_ends = np.zeros(size, np.int32)
    match_ends[positions] = positions + _common_prefix_lengths(
        data, positions, previous[positions]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of positive symbols terminated by a single 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_starts = np.flatnonzero(is_lms).astype(np.int32)
    sorter = _InducedSorter(symbols, is_s_type)

    # Inducing sorts the LMS substrings regardless of the LMS suffix order within each bucket.
    approx_sa = sorter.induce(
        lms_starts[np.argsort(symbols[lms_starts], kind="stable")]
    )
    order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        approx_sa.compress(is_lms.take(approx_sa))
    ]
    del approx_sa
    ranks = _rank_lms_substrings(symbols, lms_starts, order)
    if ranks.max() + 1 < len(ranks):
        order = _sort_suffixes(ranks)
    return sorter.induce(lms_starts[order])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, i.e. those smaller than the next suffix.

    All positions in a run of equal symbols have the same type as the run's last position.
    """
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_s_run = (symbols[:-1] < symbols[1:])[run_ends]
    return np.append(np.repeat(is_s_run, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    symbols: np.ndarray, starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, given their sorted ``order``."""
    lengths = np.diff(starts, append=starts[-1])[order]
    starts = starts[order]
    is_new = np.ones(len(order), bool)
    candidates = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    current = starts[candidates]
    previous = starts[candidates - 1]
    remaining = lengths[candidates]
    while len(candidates):
        is_equal = symbols.take(current) == symbols.take(previous)
        is_new[candidates[is_equal & (remaining == 0)]] = False
        (unresolved,) = (is_equal & (remaining > 0)).nonzero()
        candidates = candidates.take(unresolved)
        remaining = remaining.take(unresolved) - 1
        current = current.take(unresolved) + 1
        previous = previous.take(unresolved) + 1
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


class _InducedSorter:
    """Induces the order of all suffixes from the order of the leftmost S-type (LMS) suffixes."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray) -> None:
        self._symbols = symbols
        self._sizes = np.bincount(symbols)
        self._ends = np.cumsum(self._sizes)
        # For each pass, map suffix i to the bucket of suffix i - 1 if that pass places it.
        # The low bits are reserved for the offset within a batch, which makes the key sort stable.
        keys = (
            symbols.astype(np.int32 if len(self._sizes) < 2**16 else np.int64)
            << BATCH_BITS
        )
        self._larger_before = np.roll(keys | -is_s_type.view(np.int8), 1)
        self._smaller_before = np.roll(keys | -(~is_s_type).view(np.int8), 1)
        self._smaller_before[0] = EMPTY
        s_counts = np.bincount(symbols.compress(is_s_type), minlength=len(self._sizes))
        type_counts = np.column_stack([self._sizes - s_counts, s_counts]).ravel()
        self._smaller_slots = np.repeat(
            np.tile(np.int8([0, EMPTY]), len(s_counts)), type_counts
        )

    def induce(self, lms_starts: np.ndarray) -> np.ndarray:
        """Place the LMS suffixes at their bucket ends, then run the forward and backward passes."""
        # Suffix 0 has no predecessor, so it is a safe placeholder for slots the first pass skips.
        slots = (~self._smaller_slots).astype(np.int32)
        buckets = self._symbols[lms_starts]
        cumulative_counts = np.cumsum(np.bincount(buckets, minlength=len(self._sizes)))
        slots[
            (self._ends - cumulative_counts)[buckets] + np.arange(len(lms_starts))
        ] = lms_starts
        _sweep(slots, self._larger_before, self._ends - self._sizes)
        slots[1:] |= self._smaller_slots[1:]
        _sweep(
            reversed_slots := slots[::-1].copy(),
            self._smaller_before,
            len(slots) - self._ends,
        )
        return reversed_slots[::-1].copy()


def _sweep(slots: np.ndarray, prev_keys: np.ndarray, heads: np.ndarray) -> None:
    """Run one induction pass: for each suffix i in ``slots``, append suffix i - 1 to its bucket."""
    start = 0
    batch_size = 1
    offsets = np.arange(2**BATCH_BITS, dtype=prev_keys.dtype)
    while start < len(slots):
        batch = slots[start : start + batch_size]
        if batch[first_empty := batch.argmin()] == EMPTY:
            batch = batch[:first_empty]
        if len(batch) < MIN_BATCH_SIZE:
            batch = slots[start : start + MIN_BATCH_SIZE]
            _append_sequential(batch.data, prev_keys.data, heads.data, slots.data)
        else:
            _append_vectorized(
                batch, prev_keys.take(batch) | offsets[: len(batch)], heads, slots
            )
        start = start + len(batch)
        batch_size = min(4 * len(batch), len(offsets))


def _append_sequential(
    batch: memoryview, prev_keys: memoryview, heads: memoryview, slots: memoryview
) -> None:
    for suffix in batch:
        if (key := prev_keys[suffix]) != EMPTY:
            slots[heads[key >> BATCH_BITS]] = suffix - 1
            heads[key >> BATCH_BITS] += 1


def _append_vectorized(
    batch: np.ndarray, keys: np.ndarray, heads: np.ndarray, slots: np.ndarray
) -> None:
    if not len(keys := keys.compress(keys != EMPTY)):
        return
    keys.sort()
    buckets = keys >> BATCH_BITS
    (bounds,) = np.concatenate(
        [BOUNDARY_FLAG, buckets[1:] != buckets[:-1], BOUNDARY_FLAG]
    ).nonzero()
    run_starts = bounds[:-1]
    sizes = bounds[1:] - bounds[:-1]
    write_starts = heads.take(buckets := buckets.take(run_starts))
    heads[buckets] = write_starts + sizes
    targets = (write_starts - run_starts).repeat(sizes) + np.arange(len(keys))
    slots[targets] = batch.take(keys & (2**BATCH_BITS - 1)) - 1


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes, comparing one machine word at a time."""
    padded = np.append(data, np.zeros(WORD_BYTES, np.uint8))
    words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int32)
    pairs = np.arange(len(left))
    offset = 0
    while len(pairs):
        diff_bits = words[left[pairs] + offset] ^ words[right[pairs] + offset]
        lengths[pairs] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        offset += WORD_BYTES
        pairs = pairs[(diff_bits == 0) & (max_lengths[pairs] > offset)]
    return np.minimum(lengths, max_lengths)
