"""Counts that describe the surface of a text, computed row by row with built-in functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsift.llm.corpus import WORD, bind, extract_matches, index_range, text_or_empty

REPEAT_WINDOW = 8

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}"


def compute_text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep``, and these counts of each text; all are 0 for a null or empty one.

    - ``n_words``, and ``word_chars``, the code points in them
    - ``n_symbols``, the characters among ``#*$%&|<>``, and ``n_capitals``
    - ``n_lines`` that hold a word, and ``n_dup_lines``, those equal to an earlier one
    - ``n_repeat_words``, the words in any run of eight that the text holds more than once
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    cut = docs.select(*keep, text_or_empty().alias("text")).withColumns(
        {
            "words": extract_matches(text, WORD),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": _count_duplicates(lines),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(_UPPERCASE_PATTERN)),
    }
    return cut.select(
        *keep, *[count.cast("bigint").alias(name) for name, count in counts.items()]
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Hashes rule out most texts; in the others the windows themselves are sorted and compared."""
    starts = index_range(F.size(words) - REPEAT_WINDOW + 1)

    def window(start: Column) -> Column:
        return F.slice(words, start + 1, REPEAT_WINDOW)

    def spelled(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", window(start)).alias("words"), start.alias("start")
        )

    def n_covered(ordered: Column) -> Column:
        def has_twin(entry: Column, index: Column) -> Column:
            neighbours = [F.get(ordered, index + step)["words"] for step in (-1, 1)]
            return entry["words"].isin(*neighbours)

        covered = F.transform(
            F.filter(ordered, has_twin)["start"],
            lambda start: F.sequence(start, start + REPEAT_WINDOW - 1),
        )
        return F.size(F.array_distinct(F.flatten(covered)))

    may_repeat = (
        bind(
            F.transform(starts, lambda start: F.xxhash64(window(start))),
            _count_duplicates,
        )
        > 0
    )
    exact = bind(F.sort_array(F.transform(starts, spelled)), n_covered)
    return F.when(may_repeat, exact).otherwise(0)
