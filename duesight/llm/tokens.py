"""Batches of texts as flat NumPy arrays, for the operators that work on Arrow batches inside tasks."""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2**20
BATCH_BYTES = 8 * 2**20
# What a text weighs beside its bytes, so that a slice of empty texts is bounded too.
_ROW_BYTES = 64


def _build_translation_table(separators: bytes) -> bytes:
    """A byte table that lower-cases A-Z and turns each separator into a space."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace.encode())
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)
NON_LETTER_TRANSLATION = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalpha())
)


class Tokens(NamedTuple):
    """The words of several texts. Text ``i`` is ``ids[offsets[i]:offsets[i + 1]]``, as indexes of ``vocabulary``."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, which is the same in every batch."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where consecutive runs of these lengths begin, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before them."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values. Adding a word's hash to a scrambled hash extends a sequence by that word."""
    hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(32))


def to_byte_strings(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Texts or binary values as ``bytes`` objects; null is empty."""
    return values.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``data[offsets[i]:offsets[i + 1]]`` for each ``i``, without copying them."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def tokenize(texts: pa.Array, folding: bytes = WHITESPACE_TRANSLATION) -> Tokens:
    """Lower-case A-Z and split the texts into words at the separators of ``folding``."""
    raw = to_byte_strings(texts)
    data = b" ".join([b"", *raw, b""]).translate(folding)
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[0::2], edges[1::2]
    letters = np.frombuffer(data.translate(None, b" "), np.uint8)
    words = to_binary_array(
        letters, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in raw])
    )
    return Tokens(words.indices.to_numpy(), offsets, words.dictionary)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Lower the session's limit on the size of an Arrow batch to ``BATCH_BYTES``, which changes no result.

    A batch is held several times over outside the executor's heap, and by default a batch of texts may be 64 MB.
    """
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole values that are equally near to ``slice_bytes`` in size."""
    offsets = lengths_to_offsets(
        pc.binary_length(values).fill_null(0).to_numpy() + _ROW_BYTES
    )
    starts = np.flatnonzero(
        run_start_mask(offsets[:-1] * round(offsets[-1] / slice_bytes) // offsets[-1])
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def sliced_udf(
    function: Callable[..., pa.Array], kind: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """An Arrow UDF that calls ``function`` on slices sized by its first argument, which bounds a task's memory.

    It is declared non-deterministic only so that the optimizer does not run it again for a filter on its result.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        parts = slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [function(*(column[part] for column in columns)) for part in parts]
        )

    apply.__name__ = function.__name__
    return arrow_udf(apply, kind).asNondeterministic()
