from collections import Counter

from tests.helpers import collect_row_counts, create_df
from tests.llm import brute_force
from tests.llm.samples import create_documents_df, edge_case_rows, random_text
from trialsift.llm import decontamination

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = "Which of these twelve words comes last in this short École sentence?"


def test_overlap_matches_brute_force(spark, either_join):
    items = [
        (10, QUESTION),
        (9, QUESTION),
        (9, QUESTION),
        (3, "two  Words"),
        (4, "ONE"),
    ]
    items += [(5, None), (6, "?!"), (None, "another text"), (7, "a " * 10)]
    texts = [
        QUESTION.upper(),
        QUESTION.replace(" ", "_\n"),
        QUESTION.replace("comes", "goes"),
        "two words, two, words two",
        "a " * 9,
        "a " * 30,
        f"{random_text(0, 100_000)} {QUESTION[6:]}",
    ]
    rows = [*enumerate(texts), *edge_case_rows(QUESTION)]
    actual = decontamination.find_overlap(
        create_documents_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA)
    )
    expected = brute_force.benchmark_hits([text for _, text in rows], items)
    assert Counter(map(repr, map(tuple, actual.collect()))) == Counter(
        repr((doc_id, *result)) for (doc_id, _), result in zip(rows, expected)
    )


def test_matches_items_of_any_length_at_end_of_text(spark):
    words = random_text(7, 12).split()
    items = [(n, " ".join(words[:n])) for n in range(1, 13)]
    rows = [(n, " ".join(["before", *words[:n]])) for n in range(13)]
    actual = decontamination.find_overlap(
        create_documents_df(spark, rows), create_df(spark, items, ITEMS_SCHEMA)
    )
    expected = brute_force.benchmark_hits([text for _, text in rows], items)
    assert sorted(map(tuple, actual.collect())) == [
        (n, *hits) for n, hits in enumerate(expected)
    ]


def test_removes_contaminated_spans_or_documents(spark):
    benchmark = create_df(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    clean_rows = [
        (3, "Nothing, at all."),
        (3, "Nothing, at all."),
        (4, None),
        (None, ""),
    ]
    docs = create_documents_df(
        spark, [(1, f"- Before. {QUESTION} After!"), (3, QUESTION), *clean_rows]
    )
    assert collect_row_counts(
        decontamination.remove_documents(docs, benchmark)
    ) == collect_row_counts(create_documents_df(spark, clean_rows))
    expected = create_documents_df(
        spark, [(1, "- Before. After!"), (3, ""), *clean_rows]
    )
    assert collect_row_counts(
        decontamination.remove_spans(docs, benchmark)
    ) == collect_row_counts(expected)


def test_empty_tables(spark):
    docs = create_documents_df(spark, [(1, QUESTION)])
    benchmark = create_df(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    assert decontamination.find_overlap(docs.limit(0), benchmark).isEmpty()
    assert decontamination.find_overlap(docs, benchmark.limit(0)).collect() == [
        (1, 12, [], [])
    ]
