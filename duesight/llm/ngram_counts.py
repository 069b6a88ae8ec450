"""Distributed corpus-wide n-gram counting with per-token count lookup.

The count table grows with the corpus, so it is never collected or broadcast. Documents are stored as blocks of a
few megabytes of tokens. Each block pre-aggregates its n-grams and shuffles the partial counts to shards partitioned
by 64-bit n-gram hash. Each shard sums the counts and returns the totals to every block in request order. Even the
most frequent word therefore costs only one entry per block, and responses do not need to include n-gram keys.

Entries are shuffled as packed arrays rather than rows, and shards are processed in waves to bound scratch space.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from duesight.functions.measures import total
from duesight.llm.tokens import (
    to_binary_array,
    to_byte_strings,
    lengths_to_offsets,
    run_start_mask,
    mix_hashes,
    slices,
    tokenize,
)
from duesight.operators.skew import get_shuffle_partitions
from duesight.sources.storage import materialize, releasing_shuffles

BLOCK_BYTES = 4 * 2**20
NGRAMS_PER_SHARD = 2_000_000
WAVES = 3

# The hash of the end-of-text token, and the flag bit that distinguishes unigrams from higher-order n-grams.
_END_TOKEN_HASH = np.uint64(0x5851F42D4C957F2D)
_UNIGRAM = np.uint64(1)


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode each segment of non-negative integers, using seven data bits and a continuation bit per byte."""
    widths = np.ones(len(values), np.int64)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    byte_offsets = lengths_to_offsets(widths)
    encoded = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_more = values > 127
        encoded[positions] = values & 127 | has_more * 128
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(encoded, byte_offsets[offsets])


def _concat_buffers(buffers: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(to_byte_strings(buffers)), dtype)


def decode_varints(buffers: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of :func:`encode_varints` into one flat array of integers."""
    encoded = _concat_buffers(buffers, np.uint8)
    positions = np.flatnonzero(encoded < 128)
    values = encoded[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while len(pending):
        has_more = encoded[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
        values[pending] = values[pending] << 7 | encoded[positions] & 127
    return values


def unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes and the inverse indices that reconstruct the input.

    NumPy's ``sort`` is much faster than ``argsort``, so the indices are packed into the low bits of the values. A
    stable sort, which is fast on nearly sorted input, then orders any hashes that differ only in those bits.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    is_run_start = run_start_mask(sorted_hashes)
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return sorted_hashes[is_run_start], inverse


class TokenBlock(NamedTuple):
    """A block of whole documents, with their keys, training flags, token counts and flattened token hashes."""

    keys: pa.Array
    trains: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    def starts(self) -> np.ndarray:
        """Return the offset of each document's first token."""
        return lengths_to_offsets(self.lengths)[:-1]

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.starts()] = fill_value
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Return hashes of the n-grams ending at each token, with order ``n`` in row ``n - 1`` and start padding."""
        hashes = [self.tokens | _UNIGRAM]
        for n in range(2, order + 1):
            hashes.append(
                (mix_hashes(self.previous(hashes[-1], n)) + self.tokens) & ~_UNIGRAM
            )
        return np.stack(hashes)


def _read_block(row: pa.Table | pa.RecordBatch) -> TokenBlock:
    keys, is_train, lengths = (
        row[name][0].values for name in ("keys", "trains", "lengths")
    )
    token_hashes = _concat_buffers(row["vocabulary"], np.uint64)[
        decode_varints(row["tokens"])
    ]
    return TokenBlock(
        keys, is_train.to_numpy(zero_copy_only=False), lengths.to_numpy(), token_hashes
    )


def _build_token_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slices(batch["text"], block_bytes)
        ):
            tokens = tokenize(chunk["text"])
            is_train = chunk["trains"].to_numpy(zero_copy_only=False)
            token_ids = np.insert(tokens.ids + 1, tokens.offsets[1:], 0)
            lengths = np.diff(tokens.offsets) + 1
            list_columns = {
                "keys": chunk["key"],
                "trains": chunk["trains"],
                "lengths": pa.array(lengths),
            }
            yield pa.record_batch(
                {
                    name: pa.ListArray.from_arrays([0, len(chunk)], values)
                    for name, values in list_columns.items()
                }
                | {
                    "vocabulary": [
                        np.insert(
                            tokens.vocabulary_hashes(), 0, _END_TOKEN_HASH
                        ).tobytes()
                    ],
                    "tokens": encode_varints(token_ids, np.array([0, len(token_ids)])),
                    "n_tokens": [len(token_ids)],
                    "train_tokens": [lengths[is_train].sum()],
                    "train_texts": [is_train.sum()],
                }
            )

    schema = (
        f"keys array<{dict(docs.dtypes)['key']}>, trains array<boolean>, lengths array<long>, "
        "vocabulary binary, tokens binary, n_tokens long, train_tokens long, train_texts long"
    )
    return docs.mapInArrow(encode_blocks, schema).withColumn(
        "block", monotonically_increasing_id()
    )


def _answers(
    blocks: DataFrame, order: int, shard_range: range, n_shards: int
) -> DataFrame:
    """Return training counts of distinct n-grams per block and shard in ``shard_range``, in ascending hash order."""

    def get_shard_ids(ngrams: np.ndarray) -> np.ndarray:
        return ((ngrams >> 32) * n_shards >> 32).view(np.int64)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            block = _read_block(row)
            ngrams = block.ngrams(order)
            shard_ids = get_shard_ids(ngrams)
            mask = (shard_ids >= shard_range.start) & (shard_ids < shard_range.stop)
            unique_ngrams, counts = np.unique(ngrams[mask], return_counts=True)
            held_out, n_held_out = np.unique(
                ngrams[mask & ~np.repeat(block.trains, block.lengths)],
                return_counts=True,
            )
            counts[np.searchsorted(unique_ngrams, held_out)] -= n_held_out
            shard_ids = get_shard_ids(unique_ngrams)
            offsets = np.append(
                np.flatnonzero(run_start_mask(shard_ids)), len(unique_ngrams)
            )
            yield pa.record_batch(
                {
                    "block": pa.repeat(row["block"][0], len(offsets) - 1),
                    "shard": shard_ids[offsets[:-1]],
                    "ngrams": to_binary_array(unique_ngrams, offsets),
                    "counts": encode_varints(counts, offsets),
                }
            )

    def aggregate_shard(group: pa.Table) -> pa.Table:
        unique_ngrams, inverse = unique_with_inverse(
            _concat_buffers(group["ngrams"], np.uint64)
        )
        totals = np.bincount(inverse, decode_varints(group["counts"])).astype(np.int64)
        counts = encode_varints(
            totals[inverse],
            lengths_to_offsets(pc.binary_length(group["ngrams"]).to_numpy() // 8),
        )
        # Store the shard's vocabulary size on its first output row only, so it is counted once.
        n_words = np.zeros(len(group), np.int64)
        n_words[0] = np.count_nonzero(totals[unique_ngrams & _UNIGRAM > 0])
        return pa.table(
            {
                "block": group["block"],
                "shard": group["shard"],
                "counts": counts,
                "n_words": n_words,
            }
        )

    requests = blocks.mapInArrow(
        build_requests, "block long, shard long, ngrams binary, counts binary"
    )
    return requests.groupBy("shard").applyInArrow(
        aggregate_shard, "block long, shard long, counts binary, n_words long"
    )


class TrainingSize(NamedTuple):
    """The document count, token count and vocabulary size of the training set."""

    texts: int
    tokens: int
    vocabulary: int


@dataclass(frozen=True)
class NgramCounts:
    """A tokenized corpus and its n-gram training counts, both materialized in shared storage."""

    order: int
    training: TrainingSize
    key_type: str
    blocks: DataFrame
    answers: DataFrame

    def map_blocks(
        self, func: Callable[[TokenBlock, np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and its n-gram training counts, which are shaped like ``TokenBlock.ngrams``."""
        order = self.order

        def process_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            block = _read_block(row)
            _, inverse = unique_with_inverse(block.ngrams(order).ravel())
            return func(
                block,
                decode_varints(responses.sort_by("shard")["counts"])[inverse].reshape(
                    order, -1
                ),
            )

        return (
            self.blocks.groupBy("block")
            .cogroup(self.answers.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def count_ngrams(
    docs: DataFrame, order: int, block_bytes: int = BLOCK_BYTES, n_waves: int = WAVES
) -> NgramCounts:
    """Count n-grams up to ``order`` in rows where ``trains`` is true. ``docs`` also needs ``key`` and ``text``."""
    with releasing_shuffles(docs.sparkSession):
        blocks = materialize(_build_token_blocks(docs, block_bytes))
        n_tokens, train_texts, train_tokens = blocks.agg(
            *map(total, ["n_tokens", "train_texts", "train_tokens"])
        ).first()
        shards_per_wave = max(
            math.ceil(n_tokens * order / n_waves / NGRAMS_PER_SHARD),
            4 * get_shuffle_partitions(docs),
        )
        shard_ranges = [
            range(wave * shards_per_wave, (wave + 1) * shards_per_wave)
            for wave in range(n_waves)
        ]
        results = [
            materialize(_answers(blocks, order, shards, n_waves * shards_per_wave))
            for shards in shard_ranges
        ]
    responses = reduce(DataFrame.union, results)
    training_size = TrainingSize(
        train_texts, train_tokens, responses.agg(total("n_words")).first()[0]
    )
    return NgramCounts(
        order,
        training_size,
        dict(docs.dtypes)["key"],
        blocks,
        responses.drop("n_words"),
    )
