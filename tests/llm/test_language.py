import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import FULL_DOCS_SCHEMA, create_documents_df, random_text
from trialsift.llm import language
from trialsift.llm.lattice import Lattice, Vocabulary

PIECES = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b" a",
    b"bab",
    b" abab",
    "é".encode(),
]


def segmentations(data):
    if not data:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if data.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in segmentations(data[len(PIECES[piece_id]) :])
    ]


def test_lattice_sums_over_all_segmentations():
    words = ["abab", "b", "éababé", "ababab"]
    weights = np.array([1, 2, 3, 4])
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = Lattice(pa.array(words), Vocabulary(PIECES))

    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word, weight in zip(words, weights):
        paths = segmentations(f" {word}".encode())
        path_probs = np.array([piece_probs[path].prod(axis=0) for path in paths])
        likelihoods.append(path_probs.sum(axis=0))
        for path, prob in zip(paths, path_probs[:, 0]):
            np.add.at(expected_counts, path, weight * prob / likelihoods[-1][0])
    assert lattice.log_likelihoods(np.log(piece_probs)) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(np.log(piece_probs[:, 0]), weights) == pytest.approx(
        expected_counts
    )


def test_scores_every_byte_of_very_long_word():
    lattice = Lattice(pa.array(["x" * 100_000]), Vocabulary(PIECES))
    log_likelihoods = lattice.log_likelihoods(np.full((len(PIECES), 1), math.log(0.01)))
    assert log_likelihoods[0, 0] == pytest.approx(100_001 * math.log(0.01))


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rows = [
        (i, random_text(i, 50, lang), lang)
        for i, lang in enumerate(["aa", "aa", "aa", "bb"] * 10)
    ]
    rows += [
        rows[0],
        (None, None, "aa"),
        (90, "123", "wordless"),
        (91, random_text(0, 50), None),
    ]
    return language.train_model(
        create_documents_df(spark, rows, FULL_DOCS_SCHEMA), vocabulary
    )


def predict_languages(spark, texts, model):
    docs = create_documents_df(spark, enumerate(texts))
    predictions = docs.select(
        "doc_id", language.predict_language(F.col("text"), model)
    ).orderBy("doc_id")
    return [tuple(result) for _, result in predictions.collect()]


def test_identifies_language_of_unseen_texts(spark, model):
    languages = ["aa", "bb"] * 50
    texts = [
        random_text(1000 + i, 3, lang).title() + "!!"
        for i, lang in enumerate(languages)
    ]
    mostly_bb_text = f"{random_text(0, 20_000, 'aa')} {random_text(0, 200_000, 'bb')}"
    predictions = predict_languages(spark, [*texts, mostly_bb_text], model)
    assert model.languages == ["aa", "bb"]
    assert [lang for lang, _ in predictions] == [*languages, "bb"]
    assert all(0.9 < score <= 1 for _, score in predictions)


def test_only_texts_without_letters_are_undetermined(spark, model):
    *no_letter_preds, unseen_script_pred = predict_languages(
        spark, [None, "", " ", "12 + 3 — 😀", "日本語"], model
    )
    assert no_letter_preds == [("und", 0)] * 4
    assert unseen_script_pred[0] in model.languages


def test_ties_resolve_to_first_language(spark, model):
    tied_model = model._replace(log_probabilities=model.log_probabilities[:, [0, 0]])
    assert predict_languages(spark, ["anything"], tied_model) == [("aa", 0.5)]


def test_filter_drops_rejected_rows_and_preserves_columns(spark, model):
    docs = create_documents_df(
        spark, [(1, random_text(1, 9)), (1, random_text(1, 9)), (2, None), (3, "42")]
    )
    assert (
        language.filter_by_language_score(docs, model).collect()
        == docs.filter("doc_id = 1").collect()
    )


def test_empty_input(spark, vocabulary):
    empty_model = language.train_model(
        create_documents_df(spark, [], FULL_DOCS_SCHEMA), vocabulary
    )
    assert predict_languages(spark, [], empty_model) == []
    assert predict_languages(spark, ["text"], empty_model) == [("und", 0)]
