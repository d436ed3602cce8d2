"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderation provides confirmed toxic texts (positives), but unreported texts are not necessarily
clean. Given the class prior, the loss on negatives can be estimated as the loss on unlabelled texts
minus the prior times the loss on positives. Constraining this estimate to be non-negative prevents
overfitting (Kiryo, Niu, du Plessis and Sugiyama,
"Positive-unlabeled learning with non-negative risk estimator", 2017).

The model is linear in the presence and density of each term, where a term is a word or its prefix
stem. It uses the sigmoid loss, which is bounded, so a few outliers cannot dominate the fit.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsift.llm.batches import Words, chunk_ranges, split_letter_words, text_chunks
from trialsift.llm.near_copies import with_near_duplicate_weight
from trialsift.operators.skew import count_required_tasks
from trialsift.sources.workspace import materialize

STEM_LENGTH = 4

_MIN_CONFIRMED_TEXTS = 3
_MIN_PRECISION = 0.25
_MIN_DEVIANCE = 6.0

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.1
_REG_PARAM = 0.01

# A single occurrence has density below 1, so the L1 penalty favours presence where it suffices.
_SMOOTHING_WORDS = 20
_FEATURES_TYPE = "array<struct<feature int, value float>>"

_SUMS_PER_MERGE = 64

# Maps the weights and bias to a weighted sum of predicted probabilities, followed by its gradient.
_RiskFunction = Callable[[np.ndarray], np.ndarray]


class ToxicityModel(NamedTuple):
    """A linear log-odds model. ``weights`` holds all presence weights, then all density weights."""

    terms: list[str]
    weights: np.ndarray
    bias: float


def train_model(
    docs: DataFrame,
    confirmed: Column,
    prior: float | Column,
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Train with the ``confirmed`` rows as positives and all rows as the unlabelled set.

    ``prior`` is the fraction of toxic texts in the corpus, or a column to estimate it from: 1 or 0
    for a random sample of rated rows, and null elsewhere.

    The model includes every term found to be informative from counts over all rows. Each training
    step aggregates over all unconfirmed rows and at most ``max_examples`` confirmed rows, sampled
    by a hash of the id.

    Exact and near duplicates are weighted to count as about one text, so heavy duplication can
    neither make ordinary words look informative nor bias the estimated prior. Null text is treated
    as empty. With no rows, positives or informative terms, the model always predicts the prior.
    """
    is_confirmed = F.coalesce(confirmed, F.lit(False)).alias("confirmed")
    rating = F.lit(prior).cast("double").alias("rating")
    texts = with_near_duplicate_weight(
        docs.select("doc_id", "text", is_confirmed, rating)
    )
    stratum_stats = texts.groupBy("confirmed").agg(
        F.count("*").alias("n"),
        F.sum("weight").alias("texts"),
        F.expr("sum(if(rating IS NULL, 0, weight)) AS rated"),
        F.expr("sum(coalesce(rating, 0) * weight) AS toxic"),
    )
    strata = sorted(stratum_stats.collect())
    n_texts = sum(stratum.texts for stratum in strata)
    n_confirmed = sum(stratum.texts for stratum in strata if stratum.confirmed)
    if isinstance(prior, Column):
        n_rated = sum(stratum.rated for stratum in strata)
        prior = sum(stratum.toxic for stratum in strata) / n_rated if n_rated else 0.0
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    terms = _select_terms(texts, n_confirmed / n_texts, prior) if n_confirmed else []
    if not terms:
        return ToxicityModel([], np.zeros(0), _logit(prior))

    n_confirmed_rows = sum(stratum.n for stratum in strata if stratum.confirmed)
    examples = _sample_examples(
        texts.filter("confirmed"), terms, n_confirmed_rows, max_examples
    )
    features = examples["features"].combine_chunks()
    confirmed_weights = _normalize_weights(examples["weight"].to_numpy())
    corpus_weights = confirmed_weights * n_confirmed / n_texts
    unconfirmed = texts.filter("NOT confirmed").withColumn(
        "weight", F.col("weight") / n_texts
    )
    l1_penalty = _REG_PARAM * prior / n_confirmed
    with _build_negative_risk(unconfirmed, terms) as remaining_risk:
        weights, bias = minimize_risk(
            features,
            2 * len(terms),
            confirmed_weights,
            corpus_weights,
            prior,
            l1_penalty,
            remaining_risk,
        )
    return ToxicityModel(terms, weights, bias)


def predict_toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic. Null or empty text is scored as having no terms."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows, columns, values = _to_coo_arrays(_extract_features(texts, model.terms))
        raw_scores = np.bincount(rows, model.weights[columns] * values, len(texts))
        return pa.array(_sigmoid(raw_scores + model.bias))

    return score(text)


def minimize_risk(
    features: pa.ListArray,
    n_features: int,
    confirmed_weights: np.ndarray,
    corpus_weights: np.ndarray,
    prior: float,
    l1_penalty: float,
    remaining_risk: _RiskFunction | None = None,
) -> tuple[np.ndarray, float]:
    """Minimize the non-negative PU risk with Adam and return the non-negative weights and the bias.

    Each example is a list of ``feature`` and ``value`` pairs. ``confirmed_weights`` and
    ``corpus_weights`` give its sample weight among the positives and in the whole corpus.
    ``remaining_risk`` aggregates over the corpus texts that are not in ``features``. Including
    those texts, each set of sample weights sums to 1.
    """
    rows, columns, values = _to_coo_arrays(features)
    positive_weights = prior * confirmed_weights
    negative_weights = corpus_weights - positive_weights
    parameters = np.append(np.zeros(n_features), _logit(prior))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _TRAINING_STEPS + 1):
        raw_scores = np.bincount(rows, parameters[columns] * values, len(features))
        probs = _sigmoid(raw_scores + parameters[-1])
        risk_and_grad = (
            remaining_risk(parameters)
            if remaining_risk
            else np.zeros(1 + len(parameters))
        )
        # The true risk is never negative. A negative estimate means overfitting, so ascend its gradient.
        is_overfitting = negative_weights @ probs + risk_and_grad[0] < 0
        prob_grad, remaining_grad = (
            (-negative_weights, -risk_and_grad[1:])
            if is_overfitting
            else (negative_weights - positive_weights, risk_and_grad[1:])
        )
        logit_grad = prob_grad * probs * (1 - probs)
        weight_grad = np.bincount(columns, logit_grad[rows] * values, n_features)
        gradient = (
            np.append(weight_grad + l1_penalty, logit_grad.sum()) + remaining_grad
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        parameters -= (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (1 - 0.9**step)
            / scale
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])


@contextmanager
def _build_negative_risk(texts: DataFrame, terms: list[str]) -> Iterator[_RiskFunction]:
    """Yield a risk function that treats all ``texts`` as negatives, using materialized features.

    Texts with identical features are merged. The aggregation runs in Spark unless it fits in a
    single task, in which case the rows are collected to the driver once to avoid a job per step.
    """
    featurized = texts.select(
        F.sort_array(_features_column(terms)).alias("features"), "weight"
    )
    merged = materialize(
        featurized.groupBy("features").agg(F.sum("weight").alias("weight"))
    )
    n_tasks = count_required_tasks(merged.select(F.explode("features")))
    if n_tasks <= 1:
        block = _to_sparse_block(merged.toArrow())
        yield lambda parameters: _compute_block_risk(block, parameters)
        return

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stream = (
                batch.schema.serialize().to_pybytes() + batch.serialize().to_pybytes()
            )
            yield pa.record_batch([[stream]], ["stream"])

    n_tasks = min(n_tasks, texts.sparkSession.sparkContext.defaultParallelism)
    depth = max(1, math.ceil(math.log(n_tasks, _SUMS_PER_MERGE)))
    streams = merged.repartition(n_tasks).mapInArrow(serialize, "stream binary")
    blocks = streams.rdd.map(
        lambda row: _to_sparse_block(pa.ipc.open_stream(row.stream).read_all())
    )

    def compute_risk(parameters: np.ndarray) -> np.ndarray:
        return blocks.map(
            lambda block: _compute_block_risk(block, parameters)
        ).treeReduce(np.add, depth)

    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield compute_risk
    finally:
        blocks.unpersist()


def _to_sparse_block(featurized: pa.Table) -> list[np.ndarray]:
    """Return the ``features`` column as COO arrays, followed by the ``weight`` column."""
    return [
        *_to_coo_arrays(featurized["features"].combine_chunks()),
        featurized["weight"].to_numpy(),
    ]


def _compute_block_risk(block: list[np.ndarray], parameters: np.ndarray) -> np.ndarray:
    """Return a block's weighted sum of predicted probabilities, followed by its gradient."""
    rows, columns, values, sample_weights = block
    probs = _sigmoid(
        np.bincount(rows, parameters[columns] * values, len(sample_weights))
        + parameters[-1]
    )
    logit_grad = sample_weights * probs * (1 - probs)
    weight_grad = np.bincount(columns, logit_grad[rows] * values, len(parameters) - 1)
    return np.concatenate(
        [[(sample_weights * probs).sum()], weight_grad, [logit_grad.sum()]]
    )


def _select_terms(
    texts: DataFrame, confirmed_fraction: float, prior: float
) -> list[str]:
    """Select the terms that are frequent and significantly overrepresented in toxic texts."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            chunk_terms, rows, term_indices, _ = _extract_terms(
                split_letter_words(chunk["text"])
            )
            sample_weights = chunk["weight"].to_numpy()[rows]
            is_confirmed = chunk["confirmed"].to_numpy(zero_copy_only=False)[rows]
            sums = [
                np.bincount(term_indices, w).astype(float)
                for w in (sample_weights, sample_weights * is_confirmed)
            ]
            yield pa.record_batch([chunk_terms, *sums], ["term", "n", "found"])

    partial_counts = texts.select("text", "weight", "confirmed").mapInArrow(
        count_terms, "term string, n double, found double"
    )
    counts = partial_counts.groupBy("term").agg(
        F.round(F.sum("found"), 6).alias("found"),
        (F.round(F.sum("n"), 6) * confirmed_fraction).alias("expected"),
    )
    observed = F.col("found")
    expected = F.col("expected")
    deviance = observed * F.log(observed / expected) - (observed - expected)
    informative_terms = counts.filter(
        (observed >= _MIN_CONFIRMED_TEXTS)
        & (prior * observed >= _MIN_PRECISION * expected)
        & (deviance >= _MIN_DEVIANCE)
    )
    return sorted(informative_terms.select("term").toArrow()["term"].to_pylist())


def _sample_examples(
    texts: DataFrame, terms: list[str], n_rows: int, limit: int
) -> pa.Table:
    """Return ``features`` and ``weight`` for the ``limit`` rows with the lowest hashes."""
    # Prefiltering skips feature extraction for most of a large corpus while leaving enough rows.
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id", "digest"), 11) / 2.0**53
    sampled = texts.withColumn("lot", sample_key).filter(
        F.col("lot") * n_rows < 1.1 * limit + 100
    )
    featurized = sampled.select(
        "lot", "weight", _features_column(terms).alias("features")
    )
    return materialize(featurized).orderBy("lot").limit(limit).toArrow()


def _features_column(terms: list[str]) -> Column:
    """Return an expression that extracts features from the ``text`` column."""

    @F.arrow_udf(_FEATURES_TYPE)
    def features(column: pa.Array) -> pa.Array:
        return _extract_features(column, terms)

    return features("text")


def _extract_terms(words: Words) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms, and the row index, term index and density of each text-term pair."""
    stems = pc.utf8_replace_slice(words.distinct, STEM_LENGTH, 2**31, "*")
    terms = pa.concat_arrays([words.distinct, stems]).dictionary_encode()
    word_to_terms = terms.indices.to_numpy().reshape(2, -1)
    pairs, counts = np.unique(
        words.owners << 32 | word_to_terms[:, words.codes], return_counts=True
    )
    rows = pairs >> 32
    density = (
        counts * np.sqrt(_SMOOTHING_WORDS / (words.counts + _SMOOTHING_WORDS))[rows]
    )
    return terms.dictionary, rows, pairs & 0xFFFFFFFF, density


def _extract_features(texts: pa.Array, vocabulary: list[str]) -> pa.ListArray:
    """Return presence and density features for the ``vocabulary`` terms found in each text."""
    # A word can only match a term with the same prefix, so skip encoding and counting other words.
    prefixes = _word_prefixes(pc.utf8_rtrim(pa.array(vocabulary, pa.string()), "*"))
    feature_chunks = []
    for chunk in (texts[chunk_range] for chunk_range in chunk_ranges(texts)):
        words = split_letter_words(
            chunk, lambda candidates: pc.is_in(_word_prefixes(candidates), prefixes)
        )
        chunk_terms, rows, term_indices, density = _extract_terms(words)
        vocab_indices = (
            pc.index_in(chunk_terms, pa.array(vocabulary, chunk_terms.type))
            .fill_null(-1)
            .to_numpy()[term_indices]
        )
        rows, density, vocab_indices = (
            column[vocab_indices >= 0] for column in (rows, density, vocab_indices)
        )
        feature_indices = np.column_stack(
            [vocab_indices, vocab_indices + len(vocabulary)]
        ).ravel()
        values = (
            np.column_stack([np.ones_like(density), density]).ravel().astype(np.float32)
        )
        entries = pa.StructArray.from_arrays(
            [feature_indices, values], ["feature", "value"]
        )
        offsets = 2 * np.searchsorted(rows, np.arange(len(chunk) + 1)).astype(np.int32)
        feature_chunks.append(pa.ListArray.from_arrays(offsets, entries))
    return pa.concat_arrays(feature_chunks)


def _word_prefixes(words: pa.Array) -> pa.Array:
    """Return a byte prefix of each word, short enough to lie within its stem in any script."""
    return pc.binary_slice(words.cast(pa.binary()), 0, STEM_LENGTH)


def _to_coo_arrays(features: pa.ListArray) -> list[np.ndarray]:
    """Convert per-row feature lists to sparse COO arrays: row indices, column indices and values."""
    parts = [pc.list_parent_indices(features), *features.flatten().flatten()]
    return [part.to_numpy() for part in parts]


def _normalize_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum()


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
