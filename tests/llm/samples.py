"""Small synthetic corpora for tests."""

import random

from tests.helpers import create_df

DOCS_SCHEMA = "doc_id bigint, text string"
FULL_DOCS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Syllables for two synthetic languages.
SYLLABLES_BY_LANG = {
    "aa": "th he in er an ing tion st ou wh".split(),
    "bb": "sch ein ung keit ü ver ge ach ie ß".split(),
}

# Names the operators use for their internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row key_id key_text digest weight count words lines point group node size tokens start "
    "spans hit_words first item position block score confirmed id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "a\xa0b   c\x00d",
    "😀 É ß İ\ufeff",
    "x" * 5000,
]


def random_text(seed, n_words, lang="aa"):
    """Generate seeded random text in which word sequences are unlikely to repeat."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES_BY_LANG[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def edge_case_rows(text):
    """Return rows covering null and blank texts, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate(EDGE_CASE_TEXTS, start=9000))
    return [
        *rows,
        (9100, text),
        (9100, text),
        (9100, "another text"),
        (None, text),
        (None, None),
    ]


def create_documents_df(spark, rows, schema=DOCS_SCHEMA):
    """Create a DataFrame with extra columns whose names collide with the operators' internal ones."""
    df = create_df(spark, rows, schema)
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )
