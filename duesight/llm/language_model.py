"""Score texts with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of each order.
Weights are bucketed by the longest context seen in training and by that context's count, in powers of two.

The weights are fitted by leave-one-out estimation: each training text's own counts are subtracted, and the remaining
counts predict its tokens. Tasks aggregate those predictions into a log-scale histogram, whose size grows only with
the logarithm of the corpus size, and expectation-maximisation runs on the histogram.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from duesight.functions.measures import coalesce_false
from duesight.llm.ngram_counts import (
    BLOCK_BYTES,
    TokenBlock,
    NgramCounts,
    count_ngrams,
    unique_with_inverse,
)
from duesight.llm.tokens import mix_hashes
from duesight.sources.storage import materialize, releasing_shuffles

# With trigrams, 10**13 tokens can fill about 2.5 million histogram cells. Each additional order would multiply that.
MAX_ORDER = 3
LEVELS = 64
EM_ITERATIONS = 200
EM_TOLERANCE = 1e-5


def _compute_ml_estimates(
    block: TokenBlock, counts: np.ndarray, n_tokens, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and its maximum-likelihood estimate per order (0 after an unseen context).

    Every word is followed by one token, so a context's count equals that of the n-gram ending one token earlier.
    """
    context_counts = np.stack(
        [
            np.broadcast_to(n_tokens, counts.shape[1]),
            *(block.previous(n, n_texts) for n in counts[:-1]),
        ]
    )
    highest_order = np.count_nonzero(context_counts, axis=0)
    frequency = np.take_along_axis(
        context_counts, np.maximum(highest_order - 1, 0)[None], axis=0
    )[0]
    return highest_order * LEVELS + np.frexp(frequency)[1], counts / np.maximum(
        context_counts, 1
    )


def _histogram_shape(order: int) -> tuple[int, ...]:
    """Return the histogram shape: one axis for the bucket and one per n-gram order.

    On each order's axis, bin 0 holds estimates of 0 and bin k holds estimates of about 2**(1 - k).
    """
    return (order + 1) * LEVELS, *[LEVELS] * order


def _build_held_out_histogram(corpus: NgramCounts) -> pa.Table:
    """Count the training tokens (``n``) in each histogram ``cell``, using leave-one-text-out estimates."""
    order, training = corpus.order, corpus.training

    def build_block_histogram(block: TokenBlock, counts: np.ndarray) -> pa.Table:
        train_mask = np.repeat(block.trains, block.lengths)
        text_salts = np.repeat(
            mix_hashes(np.arange(len(block.lengths), dtype=np.uint64)), block.lengths
        )
        for order_counts, ngrams in zip(counts, block.ngrams(order)):
            _, inverse = unique_with_inverse((ngrams + text_salts)[train_mask])
            order_counts[train_mask] -= np.bincount(inverse)[inverse]
        n_other_tokens = training.tokens - np.repeat(block.lengths, block.lengths)
        buckets, estimates = _compute_ml_estimates(
            block, counts, n_other_tokens, training.texts - 1
        )
        bins = [
            np.where(estimate > 0, 2 - np.frexp(estimate * np.sqrt(2))[1], 0)
            for estimate in estimates[:, train_mask]
        ]
        cells, n = np.unique(
            np.ravel_multi_index((buckets[train_mask], *bins), _histogram_shape(order)),
            return_counts=True,
        )
        return pa.table({"cell": cells, "n": n})

    block_histograms = corpus.map_blocks(build_block_histogram, "cell long, n long")
    with releasing_shuffles(block_histograms.sparkSession):
        return (
            materialize(block_histograms.groupBy("cell").agg(F.sum("n").alias("n")))
            .toArrow()
            .sort_by("cell")
        )


def fit_weights(corpus: NgramCounts) -> np.ndarray:
    """Fit the mixture weights, indexed by component (uniform, unigram, bigram, ...) and bucket.

    Each component that a bucket's contexts allow gets a pseudocount of one. A bucket without held-out tokens
    therefore weights those components equally, and no token ever has probability 0.
    """
    histogram = _build_held_out_histogram(corpus)
    n, (buckets, *bins) = histogram["n"].to_numpy(), np.unravel_index(
        histogram["cell"].to_numpy(), _histogram_shape(corpus.order)
    )
    uniform = np.full(len(n), 1 / (corpus.training.vocabulary + 1))
    estimates = np.stack(
        [uniform, *(np.where(bin_idx > 0, 2.0 ** (1 - bin_idx), 0) for bin_idx in bins)]
    )
    n_buckets = _histogram_shape(corpus.order)[0]
    allowed = np.arange(corpus.order + 1)[:, None] <= np.arange(n_buckets) // LEVELS
    weights = allowed / allowed.sum(axis=0)
    for _ in range(EM_ITERATIONS):
        responsibilities = weights[:, buckets] * estimates
        responsibilities *= n / responsibilities.sum(axis=0)
        expected_counts = allowed + np.stack(
            [np.bincount(buckets, resp, n_buckets) for resp in responsibilities]
        )
        weights, prev_weights = expected_counts / expected_counts.sum(axis=0), weights
        if np.abs(weights - prev_weights).max() < EM_TOLERANCE:
            break
    return weights


def score_corpus(corpus: NgramCounts, weights: np.ndarray) -> DataFrame:
    """Score every text in ``corpus``. See :func:`score_documents` for the output columns."""
    training = corpus.training

    def score_block(block: TokenBlock, counts: np.ndarray) -> pa.Table:
        buckets, estimates = _compute_ml_estimates(
            block, counts, training.tokens, training.texts
        )
        interpolated_probs = weights[0][buckets] / (training.vocabulary + 1)
        for weight, estimate in zip(weights[1:], estimates):
            interpolated_probs += weight[buckets] * estimate
        add_one_probs = (counts[0] + 1) / (training.tokens + training.vocabulary + 1)
        starts = block.starts()
        return pa.table(
            {
                "key": block.keys,
                "held_out": ~block.trains,
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(counts[0] > 0, starts, dtype=np.int64),
                "train_tokens": np.full(len(starts), training.tokens),
                "base_score": np.add.reduceat(np.log10(add_one_probs), starts),
                "score": np.add.reduceat(np.log10(interpolated_probs), starts),
            }
        )

    stats_schema = "held_out boolean, n_tokens long, n_known long, train_tokens long"
    scores = corpus.map_blocks(
        score_block,
        f"key {corpus.key_type}, {stats_schema}, base_score double, score double",
    )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def score_documents(
    docs: DataFrame,
    trains: Column,
    order: int = MAX_ORDER,
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train a model on the rows where ``trains`` is true, and return one row of scores per row of ``docs``.

    Texts are split on ASCII whitespace with A-Z lowercased, and an end token is appended; a null text yields only
    the end token. All out-of-vocabulary words count as a single unknown token. The columns after the key are:

    * ``held_out``: whether ``trains`` is false or null.
    * ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (total training tokens).
    * ``base_score``: the log10 probability under a unigram baseline with add-one smoothing.
    * ``score``: the log10 probability under the model, and its per-token ``perplexity``.

    Keys are only passed through, so they may be null or duplicated, and duplicate rows are each counted. Without
    any training text, all scores are 0. ``block_bytes`` controls task size and does not affect the result.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 1 and {MAX_ORDER}")
    input_df = docs.select(
        col(key).alias("key"),
        col(text).alias("text"),
        coalesce_false(trains).alias("trains"),
    )
    corpus = count_ngrams(input_df, order, block_bytes)
    return score_corpus(corpus, fit_weights(corpus)).withColumnRenamed("key", key)
