"""Weighted word shingles and the rules for matching shingle windows to benchmark items."""

import string
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from areascore.llm.corpus import sizes_to_offsets, expand_run_indices
from areascore.llm.words import Words, chained, make_translation_table, split_words

PUNCTUATION_TRANSLATION = make_translation_table(string.whitespace + string.punctuation)
# Latin-1 symbols and general, ideographic and full-width punctuation, including their whitespace.
UNICODE_PUNCTUATION_PATTERN = (
    r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}\x{3008}-\x{3011}"
    r"\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"
)
# Thai, Lao, kana and Han are written without spaces, so each of their characters counts as a word.
UNSPACED_SCRIPT_PATTERN = (
    r"[\x{E00}-\x{EFF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{20000}-\x{2FFFF}]"
)


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching a shingle window to a benchmark item.

    The fingerprints must be within Hamming distance ``radius``, and the weighted Dice similarity
    (twice the shared weight over the total weight) must be at least ``min_similarity``. At a
    similarity of 0.8, fingerprints differ by 13 bits on average and by at most 19 in 97% of cases.
    Changing a word changes every shingle containing it, so an item needs about 17 words to tolerate
    one change with three-word shingles, and about 29 with five-word shingles.

    Items shorter than ``min_passage_words`` occur by chance in any corpus, so they must match an
    entire text. ``max_part_chars`` limits how much benchmark text is sent to tasks at once.
    """

    shingle_words: int = 3
    min_similarity: float = 0.8
    radius: int = 19
    min_passage_words: int = 3
    max_part_chars: int = 8 * 2**20

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.radius < 0
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "need shingle_words >= 1, radius >= 0 and 0 < min_similarity <= 1"
            )

    @property
    def least_share(self) -> float:
        """The minimum fraction of an item's weight that a matching window must contain."""
        return self.min_similarity / (2 - self.min_similarity)

    def widths_of(self, items: Words) -> np.ndarray:
        """Return each item's shingle width in words; a short item forms a single shingle."""
        return np.minimum(np.diff(items.bounds), self.shingle_words)

    def needs_whole_text(self, width: int) -> bool:
        return width < min(self.min_passage_words, self.shingle_words)


class Shingles(NamedTuple):
    """Hashes and weights of consecutive shingles.

    Shingles are weighted by byte length. Frequent words tend to be short and are less informative
    about a text's source than rare ones, so this downweights them without a frequency table.
    """

    hashes: np.ndarray
    weights: np.ndarray

    def part(self, start: int, stop: int) -> "Shingles":
        return Shingles(self.hashes[start:stop], self.weights[start:stop])

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Compute the weighted SimHash of every sliding window of ``window_size`` shingles."""
        bits = np.unpackbits(self.hashes.view(np.uint8))
        weights = self.weights[:, None]
        prefix_sums = np.zeros((len(weights) + 1, 64), np.int64)
        np.cumsum(
            np.where(bits.reshape(-1, 64), weights, -weights),
            axis=0,
            out=prefix_sums[1:],
        )
        return np.packbits(prefix_sums[window_size:] > prefix_sums[:-window_size]).view(
            np.uint64
        )

    def similarity(self, other: "Shingles") -> float:
        """Return the weighted Dice similarity of the two shingle multisets."""
        hashes = self.hashes.tolist()
        weight_by_hash = dict(zip(hashes, self.weights.tolist()))
        intersection = Counter(hashes) & Counter(other.hashes.tolist())
        shared_weight = sum(
            weight_by_hash[shingle] * count for shingle, count in intersection.items()
        )
        return 2 * shared_weight / (self.weights.sum() + other.weights.sum())


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words with punctuation removed."""
    pattern = f"({UNSPACED_SCRIPT_PATTERN})|{UNICODE_PUNCTUATION_PATTERN}"
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), pattern, r" \1 ")
    return split_words(normalized, PUNCTUATION_TRANSLATION)


def build_shingles(words: Words, width: int) -> tuple[Shingles, np.ndarray]:
    """Return the concatenated shingles of all texts and the offsets that delimit each text."""
    word_hashes = words.hashes()
    n_starts = max(words.bounds[-1] - width + 1, 0)
    hashes = reduce(
        chained, (word_hashes[offset : offset + n_starts] for offset in range(width))
    )
    counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
    text_indices, positions = expand_run_indices(counts)
    start_indices = words.bounds[text_indices] + positions
    lengths = words.starts[start_indices + width] - words.starts[start_indices]
    return Shingles(hashes[start_indices], lengths), sizes_to_offsets(counts)
