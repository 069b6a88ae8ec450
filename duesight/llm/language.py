"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training pre-aggregates counts within each task in a single pass. Scoring is a single pass against the broadcast
log-probability matrix. Neither step shuffles the text column.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from duesight.functions import unique_column_name
from duesight.llm.columns import expand_struct
from duesight.llm.tokens import (
    NON_LETTER_TRANSLATION,
    to_byte_strings,
    limit_arrow_batches,
    lengths_to_offsets,
    sliced_udf,
    slices,
)

UNDETERMINED = "und"
# Limit on languages times buckets, which caps the broadcast matrix at 256 MB. Larger models are rejected.
MAX_MODEL_CELLS = 2**26
_SLICE_BYTES = 2**18


class SparseCounts(NamedTuple):
    """A text-by-bucket count matrix in CSR format: row ``i`` consists of entries ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class NgramHashing:
    """Feature hashing of character n-grams of 1 to ``max_order`` code points into ``2**bits`` buckets."""

    max_order: int = 3
    bits: int = 18

    def count(self, texts: Sequence[str]) -> SparseCounts:
        """Count each text's n-grams by hash bucket."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        row_keys = (np.arange(len(texts) + 1) << self.bits).astype(
            np.min_scalar_type(len(texts) << self.bits)
        )
        key_prefixes = np.repeat(row_keys[:-1], lengths)
        offsets = lengths_to_offsets(lengths)
        hashes = np.zeros_like(code_points)
        in_bounds = np.ones(len(code_points), bool)
        keys = []
        for step in range(self.max_order):
            hashes = (
                (hashes ^ (hashes >> 15)) + np.roll(code_points, -step)
            ) * np.uint32(0x9E3779B1)
            keys.append((key_prefixes | (hashes >> (32 - self.bits)))[in_bounds])
            in_bounds[np.maximum(offsets[1:] - step - 1, offsets[:-1])] = False
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return SparseCounts(
            np.searchsorted(keys, row_keys),
            (keys % 2**self.bits).astype(np.intp),
            counts,
        )


@dataclass(frozen=True)
class LanguageIdModel:
    """The languages in alphabetical order, their log priors, and log probabilities by language and bucket."""

    hashing: NgramHashing
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def _normalise_texts(texts: pa.Array) -> dict[int, str]:
    """Lowercase the texts and collapse each run of ASCII non-letters into one space.

    The result is keyed by row index and omits texts without letters.
    """
    cleaned = (
        b" ".join(raw.translate(NON_LETTER_TRANSLATION).split()).decode(
            errors="replace"
        )
        for raw in to_byte_strings(texts)
    )
    return {
        row: f" {text.lower()} "
        for row, text in enumerate(cleaned)
        if any(map(str.isalpha, text))
    }


def _count_ngram_buckets(examples: DataFrame, hashing: NgramHashing) -> DataFrame:
    """Count n-grams as ``n`` per ``lang`` and ``bucket``. An extra trailing bucket holds the number of texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(2**hashing.bits, np.int64))
        n_texts = Counter()
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slices(batch["text"], _SLICE_BYTES)
        ):
            texts = _normalise_texts(chunk["text"])
            labels = chunk["lang"].to_pylist()
            offsets, buckets, counts = hashing.count(list(texts.values()))
            for row, start, end in zip(texts, offsets, offsets[1:]):
                totals[labels[row]][buckets[start:end]] += counts[start:end]
                n_texts[labels[row]] += 1
        for language, dense in totals.items():
            dense = np.append(dense, n_texts[language])
            nonzero = np.flatnonzero(dense)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero)),
                    "bucket": nonzero,
                    "n": dense[nonzero],
                }
            )

    limit_arrow_batches(examples.sparkSession)
    partial_counts = examples.mapInArrow(
        count_partition, "lang string, bucket long, n long"
    )
    return partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def train_language_id(
    docs: DataFrame,
    hashing: NgramHashing = NgramHashing(),
    smoothing: float = 0.1,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageIdModel:
    """Fit the model on all labelled rows whose text contains a letter. Rows are not deduplicated.

    If there are no such rows, the model has no languages. Buckets unseen in training do not affect predictions.
    """
    examples = docs.select(
        col(label_col).cast("string").alias("lang"), col(text_col).alias("text")
    ).dropna()
    n_labels = examples.select("lang").distinct().count()
    if n_labels * 2**hashing.bits > MAX_MODEL_CELLS:
        raise ValueError(
            f"{n_labels} languages by 2**{hashing.bits} buckets are too many to broadcast; use fewer bits"
        )
    totals = _count_ngram_buckets(examples, hashing).toArrow()
    languages = totals["lang"].unique().sort()
    matrix = np.zeros((len(languages), 2**hashing.bits + 1))
    matrix[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["bucket"].to_numpy()
    ] = totals["n"].to_numpy()
    counts, n_texts = matrix[:, :-1], matrix[:, -1]
    is_observed = counts.any(axis=0)
    smoothed = counts[:, is_observed] + smoothing
    log_probabilities = np.zeros(counts.shape, np.float32)
    log_probabilities[:, is_observed] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    return LanguageIdModel(
        hashing,
        tuple(languages.to_pylist()),
        np.log(n_texts / n_texts.sum()),
        log_probabilities,
    )


def _prediction(docs: DataFrame, model: LanguageIdModel, text_col: str) -> Column:
    limit_arrow_batches(docs.sparkSession)
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    hashing = model.hashing
    log_priors = model.log_priors
    labels = [*model.languages, UNDETERMINED]

    def predict_language(texts: pa.Array) -> pa.Array:
        label_indices = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        normalised = _normalise_texts(texts)
        if normalised and len(log_priors):
            offsets, buckets, counts = hashing.count(list(normalised.values()))
            log_likelihoods = [
                np.add.reduceat(row[buckets] * counts, offsets[:-1])
                for row in log_probs_bc.value
            ]
            log_joint = np.column_stack(log_likelihoods) + log_priors
            label_indices[list(normalised)] = log_joint.argmax(axis=1)
            scores[list(normalised)] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(label_indices), scores], ["lang_pred", "score"]
        )

    return sliced_udf(predict_language, "lang_pred string, score double", _SLICE_BYTES)(
        text_col
    )


def identify_language(
    docs: DataFrame, model: LanguageIdModel, text_col: str = "text"
) -> DataFrame:
    """Add each row's most probable language as ``lang_pred`` and its posterior probability as ``score``.

    Only the text column is read. Null texts and texts without letters get ``und`` and a score of 0, as do all texts
    if the model has no languages. Ties are broken alphabetically.
    """
    return expand_struct(docs, _prediction(docs, model, text_col))


def filter_by_language(
    docs: DataFrame,
    model: LanguageIdModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in ``languages`` and scores at least ``min_score``.

    ``languages`` defaults to all of the model's languages. A model with no languages cannot classify anything, so
    only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(col(text_col).rlike(r"\p{L}"))
    prediction_col = unique_column_name("_prediction", docs)
    is_target_language = col(prediction_col)["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    predicted = docs.withColumn(prediction_col, _prediction(docs, model, text_col))
    return predicted.filter(
        is_target_language & (col(prediction_col)["score"] >= min_score)
    ).drop(prediction_col)
