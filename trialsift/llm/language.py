"""Language identification using subword unigram models, marginalized over all segmentations.

Each language has its own distribution over the pieces of one fixed, public vocabulary. A word's
probability is summed over all of its segmentations, so the score does not depend on the one a
tokenizer happens to choose. The probabilities are fitted by expectation maximisation (EM) on the
word counts of the full labelled corpus.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsift.llm.batches import chunk_ranges, split_letter_words, text_chunks
from trialsift.llm.lattice import Lattice, Vocabulary
from trialsift.sources.workspace import materialize

UNDETERMINED = "und"

# Probability mass spread uniformly over all pieces, so an unseen script favours no language.
_UNIFORM_SMOOTHING_WEIGHT = 0.001

# Each word is scored once per chunk, so large chunks save work. The other two limit lattice size.
_CHUNK_BYTES = 4 * 2**20
_LATTICE_BYTES = 2**17
_LANGUAGES_AT_ONCE = 16


class LanguageModel(NamedTuple):
    """Piece log probabilities by language. Uses 4 bytes per piece per language."""

    vocabulary: Vocabulary
    languages: list[str]
    log_probabilities: np.ndarray


def train_model(
    docs: DataFrame, vocabulary: Vocabulary, steps: int = 3
) -> LanguageModel:
    """Fit a model for every non-null ``lang`` that has words. Rows are not deduplicated."""
    labelled = docs.filter(F.col("lang").isNotNull()).select("lang", "text")
    partial_counts = labelled.mapInArrow(
        _count_words, "lang string, word string, n bigint"
    )
    word_counts = materialize(
        partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )
    languages = sorted(
        row.lang for row in word_counts.select("lang").distinct().collect()
    )

    uniform = np.full(
        (vocabulary.size, len(languages)), -np.log(vocabulary.size), np.float32
    )
    model = LanguageModel(vocabulary, languages, uniform)
    for _ in range(steps if languages else 0):
        model = _run_em_step(model, word_counts)
    return model


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of the most likely language (``lang_pred``) and its posterior (``score``).

    The prior is uniform, and ties go to the language that sorts first. Returns ``und`` with a score
    of 0 if the text is null or has no letters, or if the model has no languages.
    """

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        chunks = chunk_ranges(texts, _CHUNK_BYTES)
        return pa.concat_arrays(
            [_predict_batch(texts[chunk], model) for chunk in chunks]
        )

    return identify(text)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose top language score exceeds ``min_score``, preserving all columns."""
    return docs.filter(predict_language(F.col("text"), model)["score"] > min_score)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        for lang in pc.unique(chunk["lang"]):
            words = split_letter_words(
                chunk["text"].filter(pc.equal(chunk["lang"], lang))
            )
            langs = pa.repeat(lang, len(words.distinct))
            yield pa.record_batch(
                {"lang": langs, "word": words.distinct, "n": np.bincount(words.codes)}
            )


def _build_lattices(
    words: pa.Array, vocabulary: Vocabulary
) -> Iterator[tuple[slice, Lattice]]:
    for word_slice in chunk_ranges(words, _LATTICE_BYTES):
        yield word_slice, Lattice(words[word_slice], vocabulary)


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM iteration. Collects one count per piece and language to the driver."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(model.log_probabilities.shape)
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                lang_index = model.languages.index(lang.as_py())
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                for word_slice, lattice in _build_lattices(
                    lang_batch["word"], model.vocabulary
                ):
                    counts[:, lang_index] += lattice.expected_counts(
                        model.log_probabilities[:, lang_index],
                        lang_batch["n"][word_slice].to_numpy(),
                    )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": counts.flat[nonzero_indices]}
        )

    partial_counts = word_counts.mapInArrow(run_e_step, "cell bigint, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(model.log_probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    probabilities = (1 - _UNIFORM_SMOOTHING_WEIGHT) * counts / counts.sum(
        axis=0
    ) + _UNIFORM_SMOOTHING_WEIGHT / len(counts)
    return model._replace(log_probabilities=np.log(probabilities).astype(np.float32))


def _predict_batch(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    best_indices = np.zeros(len(texts), np.int64)
    scores = np.zeros(len(texts))
    if model.languages:
        log_likelihoods = _log_likelihoods(texts, model)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        is_scorable = has_letter.to_numpy(zero_copy_only=False)
        best_indices = np.where(
            is_scorable, log_likelihoods.argmax(axis=0), len(model.languages)
        )
        scores = is_scorable / np.exp(
            log_likelihoods - log_likelihoods.max(axis=0)
        ).sum(axis=0)
    labels = pa.array([*model.languages, UNDETERMINED]).take(best_indices)
    return pa.StructArray.from_arrays(
        [labels, pa.array(scores)], ["lang_pred", "score"]
    )


def _log_likelihoods(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return log-likelihoods with shape ``(n_languages, n_texts)``."""
    words = split_letter_words(texts)
    word_scores = np.zeros((len(model.languages), len(words.distinct)), np.float32)
    for word_slice, lattice in _build_lattices(words.distinct, model.vocabulary):
        for start in range(0, len(model.languages), _LANGUAGES_AT_ONCE):
            lang_slice = slice(start, start + _LANGUAGES_AT_ONCE)
            word_scores[lang_slice, word_slice] = lattice.log_likelihoods(
                model.log_probabilities[:, lang_slice]
            ).T
    return np.array(
        [np.bincount(words.owners, row[words.codes], len(texts)) for row in word_scores]
    )
