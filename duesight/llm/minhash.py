"""Shingling, MinHash signatures and sequential Bayesian candidate pruning for a batch of texts.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search", 2012). Shingles are represented as 64-bit hashes throughout.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from duesight.llm.columns import meets_min_ratio
from duesight.llm.tokens import (
    to_binary_array,
    to_byte_strings,
    lengths_to_offsets,
    run_start_mask,
    mix_hashes,
    tokenize,
)

# Each minimum hash is truncated to this type. Collisions can only keep a candidate pair longer, never prune it.
SIGNATURE_TYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Two texts are near-duplicates (linked) if their sets of ``shingle_words``-word shingles have a Jaccard similarity
    of at least ``threshold``. ``miss_probability`` bounds the probability that a pair at the threshold shares no
    band, and candidates are pruned when their posterior probability of being near-duplicates falls below it.
    Signatures are compared ``batch_size`` hashes at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    rows_per_band: int = 5
    batch_size: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "threshold must lie in (0, 1] and miss_probability in (0, 1)"
            )

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands needed to stay within ``miss_probability``."""
        band_miss_prob = 1 - self.threshold**self.rows_per_band
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @property
    def n_hashes(self) -> int:
        """The signature length: enough hashes for all bands, rounded up to a multiple of ``batch_size``."""
        return (
            math.ceil(self.bands * self.rows_per_band / self.batch_size)
            * self.batch_size
        )

    def chance_of_link(self, n_matches: int, n_compared: int) -> float:
        """Return the posterior probability that the similarity reaches the threshold, under a uniform prior.

        The posterior is Beta(n_matches + 1, n_compared - n_matches + 1), whose upper tail is a binomial sum.
        """
        if self.threshold == 1:
            return float(n_matches == n_compared)
        n = n_compared + 1
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        return sum(
            math.exp(math.log(math.comb(n, k)) + k * log_p + (n - k) * log_q)
            for k in range(n_matches + 1)
        )

    @cached_property
    def min_agreements(self) -> tuple[int, ...]:
        """The minimum cumulative number of matching hashes a pair needs after each batch to avoid being pruned."""
        min_matches, n_matches = [], 0
        for n_compared in range(self.batch_size, self.n_hashes + 1, self.batch_size):
            while (
                n_matches < n_compared
                and self.chance_of_link(n_matches, n_compared) < self.miss_probability
            ):
                n_matches += 1
            min_matches.append(n_matches)
        return tuple(min_matches)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingles.

        A text shorter than ``shingle_words`` yields one shingle, and a text with no words yields none.
        """
        tokens = tokenize(texts)
        lengths = np.diff(tokens.offsets)
        # Pad each text so that its shingles don't extend into the next one.
        padding = self.shingle_words - 1
        word_hashes = np.insert(
            tokens.vocabulary_hashes()[tokens.ids],
            np.repeat(tokens.offsets[1:], padding),
            0,
        )
        shingles = word_hashes
        for shift in range(1, self.shingle_words):
            shingles = mix_hashes(shingles) + np.roll(word_hashes, -shift)
        counts = np.maximum(lengths - padding, lengths > 0)
        sorted_shingles = (
            np.sort(shingles[start : start + n])
            for start, n in zip(lengths_to_offsets(lengths + padding), counts)
        )
        return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature row per shingle set. The signature of an empty set is meaningless."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        # Multiplying odd 32-bit values by an odd factor permutes them.
        values = np.concatenate(shingle_sets).astype(np.uint32) | 1
        factors = (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.n_hashes, dtype=np.uint32
            )
            | 1
        )
        signatures = np.zeros((len(shingle_sets), self.n_hashes), SIGNATURE_TYPE)
        signatures[sizes > 0] = (
            np.column_stack([np.minimum.reduceat(values * k, starts) for k in factors])
            >> 1
        )
        return signatures

    def plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the indices of signature pairs that pass Bayesian pruning. Pruned pairs skip all later batches."""
        candidates = np.arange(len(left))
        n_matches = np.zeros(len(left), np.int64)
        for batch_idx, min_matches in enumerate(self.min_agreements):
            batch = slice(
                batch_idx * self.batch_size, (batch_idx + 1) * self.batch_size
            )
            n_matches = n_matches + (
                left[candidates, batch] == right[candidates, batch]
            ).sum(axis=1)
            candidates = candidates[n_matches >= min_matches]
            n_matches = n_matches[n_matches >= min_matches]
        return candidates

    def share_a_band(
        self, left: np.ndarray, right: np.ndarray, n_bands: int
    ) -> np.ndarray:
        """Return a mask of the signature pairs that match on any of the first ``n_bands`` bands."""
        width = n_bands * self.rows_per_band
        matches = left[:, :width] == right[:, :width]
        return (
            matches.reshape(len(matches), n_bands, self.rows_per_band)
            .all(axis=2)
            .any(axis=1)
        )

    def is_link(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets reaches the threshold."""
        intersection_size = len(np.intersect1d(left, right, assume_unique=True))
        return meets_min_ratio(
            intersection_size,
            len(left) + len(right) - intersection_size,
            self.threshold,
        )

    def sketch_texts(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, a 128-bit fingerprint of its shingle set, and its MinHash signature."""
        shingle_sets = self.shingle_sets(texts)
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "fingerprint": pa.array(
                [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ]
            ),
            "signature": to_binary_array(
                self.signatures(shingle_sets).ravel(),
                np.arange(len(shingle_sets) + 1) * self.n_hashes,
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    def list_shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle set as a list of int64 hashes."""
        return pa.array(
            [shingles.view(np.int64) for shingles in self.shingle_sets(texts)],
            pa.list_(pa.int64()),
        )

    def screen_pairs(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return whether each pair of serialised signatures passes Bayesian pruning."""
        flat_signatures = (
            np.frombuffer(b"".join(to_byte_strings(side)), SIGNATURE_TYPE)
            for side in (left, right)
        )
        passing_indices = self.plausible(
            *(side.reshape(-1, self.n_hashes) for side in flat_signatures)
        )
        return pa.array(np.isin(np.arange(len(left)), passing_indices))

    def verify_pairs(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return whether the exact Jaccard similarity of each pair of texts reaches the threshold."""
        return pa.array(
            map(self.is_link, self.shingle_sets(left), self.shingle_sets(right)),
            pa.bool_(),
        )
