import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import create_documents_df, edge_case_rows, random_text
from trialsift.llm import toxicity
from trialsift.llm.batches import split_letter_words
from trialsift.llm.near_copies import with_near_duplicate_weight

# Synthetic insults used as toxic terms in these tests.
INSULTS = ["zorblat", "Zorbling", "quaffle!", "vexmuk"]
SCHEMA = "doc_id bigint, text string, reported boolean"


def make_text(doc_id):
    insult = INSULTS[doc_id // 5 % 4] if doc_id % 5 == 0 else ""
    return f"{random_text(doc_id, 30)} {insult} {random_text(-doc_id, 5)}"


def score_texts(spark, texts, model):
    docs_df = create_documents_df(spark, enumerate(texts))
    scored_df = docs_df.select(
        "doc_id", toxicity.predict_toxicity(F.col("text"), model)
    ).orderBy("doc_id")
    return np.array([score for _, score in scored_df.collect()])


@pytest.mark.parametrize("max_examples", [30_000, 600])
def test_detects_unreported_toxic_texts(spark, max_examples):
    rows = [(i, make_text(i), True if i % 15 == 0 else None) for i in range(3000)]
    rows += edge_case_rows(make_text(1)) + [
        (5000 + i, make_text(0), True) for i in range(300)
    ]
    docs_df = create_documents_df(spark, rows, SCHEMA)
    model = toxicity.train_model(
        docs_df, F.col("reported"), 0.2, max_examples=max_examples
    )

    holdout_ids = np.arange(10_000, 10_500)
    scores = score_texts(
        spark, [make_text(int(doc_id)) for doc_id in holdout_ids], model
    )
    assert ((scores >= 0.5) == (holdout_ids % 5 == 0)).mean() >= 0.99

    filler = "x " * 500_000
    *clean_scores, toxic_suffix_score = score_texts(
        spark, [None, "", filler, filler + "vexmuk"], model
    )
    assert (
        len(set(clean_scores)) == 1
        and 0 <= clean_scores[0] < 0.1
        and 0.5 < toxic_suffix_score <= 1
    )


def test_near_duplicates_of_long_toxic_text_do_not_dominate_vocabulary(spark):
    long_text = random_text(-1, 6000)
    rows = [(i, make_text(i), i % 15 == 0) for i in range(3000)]
    rows += [(i, f"{long_text} {INSULTS[0]} {i}", True) for i in range(5000, 5300)]
    model = toxicity.train_model(
        create_documents_df(spark, rows, SCHEMA), F.col("reported"), 900 / 3300
    )

    holdout_ids = np.arange(10_000, 10_500)
    flagged = (
        score_texts(spark, [make_text(int(doc_id)) for doc_id in holdout_ids], model)
        >= 0.5
    )
    assert (
        flagged[holdout_ids % 5 == 0].all()
        and flagged[holdout_ids % 5 != 0].mean() <= 0.01
    )


def test_vocabulary_includes_all_predictive_terms(spark):
    # 50 groups of 30 synthetic insults each.
    insults = ["".join(letters) for letters in product("bcdfjkl", repeat=4)][:1500]

    def make_toxic_text(doc_id):
        insult_group = insults[doc_id % 50 * 30 :][:30]
        return " ".join(
            f"{insult} {random_text(f'{doc_id} {insult}', 1)}"
            for insult in insult_group
        )

    rows = [
        (i, make_toxic_text(i) if i < 300 else random_text(i, 60), i < 300)
        for i in range(3000)
    ]
    model = toxicity.train_model(
        create_documents_df(spark, rows, SCHEMA), F.col("reported"), 0.1
    )
    assert (
        score_texts(spark, map(make_toxic_text, range(10_000, 10_050)), model) >= 0.5
    ).all()
    assert set(insults) <= set(model.terms)


def test_near_duplicate_cluster_weights_sum_to_about_one(spark, either_join):
    words = random_text(0, 300).split()
    rows = [(i, " ".join([*words[:i], "changed", *words[i + 1 :]])) for i in range(200)]
    rows += [(i, random_text(i, 40)) for i in range(200, 300)]
    rows += [(300, "one"), (301, "one"), (302, None), (303, ""), (304, "two")]
    weighted_df = with_near_duplicate_weight(
        create_documents_df(spark, rows).select("doc_id", "text")
    )
    weights = [row.weight for row in weighted_df.orderBy("doc_id").collect()]
    assert sum(weights[:200]) == pytest.approx(1, abs=0.2)
    assert weights[200:] == [1] * 100 + [0.5] * 4 + [1]


def test_near_duplicates_do_not_bias_estimated_prior(spark):
    rows = [(i, random_text(i, 30), False if i < 9 else None) for i in range(20)]
    rows += [(i, f"{random_text(100, 30)} {i}", True) for i in range(100, 200)]
    docs_df = create_documents_df(spark, rows, SCHEMA)
    model = toxicity.train_model(docs_df, F.col("reported"), prior=F.col("reported"))
    assert score_texts(spark, ["text"], model) == pytest.approx([0.1])


def test_training_uses_all_unlabeled_texts(spark, either_grouping):
    texts = [f"{make_text(i)} {random_text(f'end {i}', i % 40)}" for i in range(1500)]
    reported = np.arange(1500) % 15 == 0
    docs_df = create_documents_df(
        spark, zip(range(1500), texts, reported.tolist(), strict=True), SCHEMA
    )
    model = toxicity.train_model(docs_df, F.col("reported"), 0.15, max_examples=100)

    features = toxicity._extract_features(pa.array(texts), model.terms)
    n_features = len(model.weights)
    corpus_weights = np.full(1500, 1 / 1500)
    penalty = toxicity._REG_PARAM * 0.15 / 100
    weights, bias = toxicity.minimize_risk(
        features, n_features, reported / 100, corpus_weights, 0.15, penalty
    )
    assert weights.any() and model.weights == pytest.approx(weights, abs=1e-6)
    assert model.bias == pytest.approx(bias, abs=1e-6)


def test_filtered_out_words_are_counted_but_not_encoded():
    words = split_letter_words(
        pa.array([" a, B a", None, "", "b"]), lambda tokens: pc.equal(tokens, "a")
    )
    assert words.distinct.to_pylist() == ["a"] and words.owners.tolist() == [0, 0]
    assert words.counts.tolist() == [3, 0, 0, 1]


@pytest.mark.parametrize("text_type", [pa.string(), pa.large_string()])
@pytest.mark.parametrize(
    "known",
    [[], ["ab", "ab*", "abcd*", "abcé*", "zorblat", "ж*", "жужж*", "日本語", "😀*"]],
)
def test_features_match_brute_force_for_short_words_and_any_script(text_type, known):
    texts = [None, "", " 12 *", "AB abc abcd abcde ab* abcéf abcè zorblat zorbling"]
    texts += [
        "Ж жу жужжать жужелица",
        "日本語 日本 😀 😀😀",
        "nothing known",
        texts[-1],
    ]
    features = toxicity._extract_features(pa.array(texts, text_type), known).to_pylist()
    for text, actual in zip(texts, features, strict=True):
        words = re.findall("[a-z\x80-\U0010ffff]+", (text or "").lower())
        counts = Counter(words + [f"{word[:4]}*" for word in words])
        counts_by_index = {
            index: counts[term] for index, term in enumerate(known) if term in counts
        }
        expected = dict.fromkeys(counts_by_index, 1.0)
        for index, n in counts_by_index.items():
            expected[index + len(known)] = n * (20 / (len(words) + 20)) ** 0.5
        assert {entry["feature"]: entry["value"] for entry in actual} == pytest.approx(
            expected
        )


def test_risk_on_clean_texts_stays_non_negative():
    # Each example has a unique feature, so an unconstrained fit would memorise the labeled positives.
    features = pa.array([[{"feature": index, "value": 1.0}] for index in range(100)])
    positive_weights = np.repeat([0.1, 0], [10, 90])
    corpus_weights = np.full(100, 0.01)
    weights, bias = toxicity.minimize_risk(
        features, 100, positive_weights, corpus_weights, 0.5, 0
    )
    assert (corpus_weights - 0.5 * positive_weights) @ (
        1 / (1 + np.exp(-weights - bias))
    ) > -0.01


@pytest.mark.parametrize(
    "rows", [[], [(1, "text", False)]], ids=["empty", "unconfirmed"]
)
def test_scores_equal_prior_without_positive_examples(spark, rows):
    model = toxicity.train_model(
        create_documents_df(spark, rows, SCHEMA), F.col("reported"), 0.1
    )
    assert score_texts(spark, [None, "text"], model) == pytest.approx([0.1, 0.1])


def test_single_positive_example_yields_empty_vocabulary(spark):
    docs_df = create_documents_df(spark, [(1, None, True)], SCHEMA)
    model = toxicity.train_model(docs_df, F.col("reported"), 0.1)
    assert model.terms == [] and score_texts(spark, ["text"], model) == pytest.approx(
        [0.1], abs=0.02
    )
