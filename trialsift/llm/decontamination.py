"""Detect and remove benchmark contamination in training texts using n-gram overlap.

Words are runs of ASCII letters, digits and non-ASCII characters, compared with A-Z lowercased,
so punctuation and spacing do not affect matching. A benchmark item yields a window for every
``window_words`` consecutive words, or a single window if it is shorter.

In all functions, a null or empty text in either table has no words. An item without an id still
flags words but is not listed in ``item_ids``. Duplicate rows in either table do not affect matches,
and duplicate documents get the same result. An empty benchmark flags nothing.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsift.llm import corpus
from trialsift.llm.corpus import ROW_KEY, bind, extract_matches, index_range
from trialsift.operators.skew import LookupTable
from trialsift.sources.workspace import materialize

WINDOW_WORDS = 10

# Java matches a class of single characters by table lookup, three times as fast as using ranges.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"


def find_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``hit_words`` (word indices) and ``item_ids``."""
    n_words = F.regexp_count("text", F.lit(_WORD)).cast("bigint")
    word_counts = (
        corpus.select_keyed_texts(docs).withColumn("n_words", n_words).drop("text")
    )
    return corpus.join_on_row_key(
        word_counts, _find_contaminated_rows(docs, benchmark, window_words), "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("hit_words", F.array()).alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def remove_documents(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark window, keeping all columns."""
    return corpus.anti_join_on_row_key(
        docs, _find_contaminated_rows(docs, benchmark, window_words)
    )


def remove_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all rows."""
    text = F.col("row.text")
    hit_words = F.col("hit_words")

    def join_unmatched_words(words: Column, separators: Column) -> Column:
        unmatched_indices = F.array_except(index_range(F.size(words)), hit_words)
        parts = F.transform(
            unmatched_indices, lambda i: F.concat(words[i], separators[i + 1])
        )
        return F.concat_ws("", separators[0], parts)

    cleaned_text = bind(
        extract_matches(text, _WORD),
        lambda words: bind(
            F.split(text, _WORD), lambda seps: join_unmatched_words(words, seps)
        ),
    )
    cleaned_row = F.col("row").withField(
        "text", F.when(hit_words.isNull(), text).otherwise(cleaned_text)
    )
    keyed_docs = corpus.wrap_in_struct(docs, *corpus.row_key())
    with_hits = corpus.join_on_row_key(
        keyed_docs, _find_contaminated_rows(docs, benchmark, window_words), "left"
    )
    return with_hits.select(F.inline(F.array(cleaned_row)))


def _find_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Materialize the row key, ``hit_words`` and ``item_ids`` of each contaminated row.

    At each word, windows are built only for the widths of benchmark windows starting with that
    word, so short items add little work. Windows are prefiltered by hash, then verified by comparing
    the full n-gram. The lookup tables are broadcast if their measured size is small enough, which
    avoids shuffling text; otherwise salted joins are used.
    """
    items = benchmark.select("item_id", _extract_words().alias("words"))
    with_width = items.withColumn(
        "width", F.least(F.size("words"), F.lit(window_words))
    )
    ngrams = materialize(
        _build_windows(_explode_window_starts(with_width, window_words))
        .drop("start")
        .distinct()
    )
    first_word_lookup = LookupTable(
        ngrams.select("opening", "width").distinct(), ["opening"]
    )
    hash_lookup = LookupTable(ngrams.select("hash").distinct(), ["hash"])
    ngram_lookup = LookupTable(ngrams.select("gram", "item_id"), ["gram"])

    starts = _explode_window_starts(
        docs.select(*corpus.row_key(), _extract_words().alias("words")), window_words
    )
    spread_by = [*ROW_KEY, "start"]
    windows = _build_windows(first_word_lookup.join(starts, "inner", spread_by)).drop(
        "opening"
    )
    candidates = ngram_lookup.prepared(
        hash_lookup.join(windows, "left_semi", spread_by)
    )
    matches = ngram_lookup.join(candidates, "inner", spread_by)

    matched_spans = F.collect_set(
        F.sequence("start", F.col("start") + F.col("width") - 1)
    )
    hits_per_row = matches.groupBy(ROW_KEY).agg(
        F.sort_array(F.array_distinct(F.flatten(matched_spans))).alias("hit_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return materialize(hits_per_row)


def _extract_words() -> Column:
    lowercased = F.translate(
        corpus.text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return extract_matches(lowercased, _WORD)


def _explode_window_starts(texts: DataFrame, window_words: int) -> DataFrame:
    """Explode ``words`` into one row per ``start`` index, with that word's hash as ``opening``.

    ``n_left`` counts the words from ``start`` on; ``ahead`` holds up to ``window_words`` of them.
    """
    words, start = F.col("words"), F.col("start")
    start_columns = {
        "opening": F.xxhash64(words[start]),
        "n_left": F.size(words) - start,
        "ahead": F.slice(words, start + 1, window_words),
    }
    starts = texts.withColumn("start", F.explode(index_range(F.size(words))))
    return starts.withColumns(start_columns).drop("words")


def _build_windows(starts: DataFrame) -> DataFrame:
    """Keep starts with at least ``width`` words left; add each window's ``hash`` and ``gram``."""
    lookahead, width = F.col("ahead"), F.col("width")
    window = F.when(F.size(lookahead) > width, F.slice(lookahead, 1, width)).otherwise(
        lookahead
    )
    ngram_columns = {"hash": F.xxhash64(window), "gram": F.concat_ws(" ", window)}
    return (
        starts.filter(F.col("n_left") >= width)
        .withColumns(ngram_columns)
        .drop("n_left", "ahead")
    )
