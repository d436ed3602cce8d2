"""Finding and sanitising personal data and the terms that give it away, in built-in functions.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. These values are the
protected entities. Masking them is not enough where other words of the text single them out, so
``disclosure`` measures from the whole corpus how much each term reveals about each of them.

In all functions a null or empty text has no spans, exact copies count as one text and get the same
spans, other columns play no part, and no rows give no rows. A text without personal data is never
changed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialsift.functions.columns import any_of
from trialsift.llm import corpus, disclosure
from trialsift.llm.corpus import bind, extract_matches, index_range
from trialsift.operators.skew import LookupTable
from trialsift.sources.workspace import materialize, stored

# The kinds of personal data. Possessive repeats and look-behinds keep matching linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM_KIND = "term"
KINDS = [*PATTERNS, TERM_KIND]

MIN_DISCLOSURE = 0.9
MIN_TEXTS = 2

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_spans(
    docs: DataFrame, min_disclosure: float = MIN_DISCLOSURE, min_texts: int = MIN_TEXTS
) -> DataFrame:
    """Per row: ``doc_id`` and its ``spans``, in the order of their starts.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind``, and for a term its
    ``disclosure``. A term is marked in a text if it reveals at least the share ``min_disclosure``
    of an entity of that text, and stands with it in at least ``min_texts`` different texts.
    """
    rows = docs.select("doc_id", corpus.text_digest().alias("digest"))
    by_text = LookupTable(_spans_by_text(docs, min_disclosure, min_texts), ["digest"])
    found = by_text.join(rows, "left", spread_by=["doc_id"])
    spans = F.transform("spans", lambda span: span.dropFields("free_from"))
    return found.select("doc_id", F.coalesce(spans, F.array()).alias("spans"))


def sanitize(
    docs: DataFrame,
    min_disclosure: float = MIN_DISCLOSURE,
    remove_from: float = 1.0,
    min_texts: int = MIN_TEXTS,
    length_column: str | None = None,
) -> DataFrame:
    """All rows and columns, with the spans of ``find_spans`` replaced in ``text``.

    Personal data is generalised to its kind, as in ``[EMAIL]``. A revealing term is generalised to
    ``[NUMBER]``, ``[NAME]`` or ``[WORD]``, or removed if its disclosure reaches ``remove_from``.
    Where a text changes, its new number of characters goes into ``length_column``.
    """
    rows = corpus.wrap_in_struct(
        docs, F.col("doc_id"), corpus.text_digest().alias("digest")
    )
    by_text = LookupTable(_spans_by_text(docs, min_disclosure, min_texts), ["digest"])
    found = by_text.join(rows, "left", spread_by=["doc_id"])
    text, spans = F.col("row.text"), F.col("spans")
    # With four bytes to each code point, a cut costs the same wherever it is in the text.
    masked = bind(
        F.encode(text, "UTF-32"), lambda wide: _mask_spans(wide, spans, remove_from)
    )
    changed = F.col("row").withField("text", masked)
    if length_column:
        length = F.length(masked).cast(docs.schema[length_column].dataType)
        changed = changed.withField(length_column, length)
    return found.select(
        F.inline(F.array(F.when(spans.isNull(), F.col("row")).otherwise(changed)))
    )


@stored
def _spans_by_text(docs: DataFrame, min_disclosure: float, min_texts: int) -> DataFrame:
    """The ``spans`` of each ``digest`` that has any; ``free_from`` is where earlier ones end.

    Beyond the counts of terms, all work is done on one copy of each text that matches a pattern.
    """
    texts = docs.select("doc_id", corpus.text_or_empty().alias("text"))
    matching = texts.filter(any_of(map(_may_contain, PATTERNS)))
    digested = matching.select(corpus.text_digest().alias("digest"), "text")
    suspects = materialize(digested.dropDuplicates(["digest"]))
    found = F.concat(
        *[_extract_matches(kind, pattern) for kind, pattern in PATTERNS.items()]
    )
    personal = materialize(_locate_matches(suspects, found).filter(_is_valid()))

    value = F.col("value")
    is_number = F.col("kind").isin("card", "phone")
    entity = F.when(is_number, _digits(value)).otherwise(F.lower(value)).alias("entity")
    mentions = personal.select("digest", entity)
    revealing = disclosure.revealing_terms(
        texts, suspects, mentions, min_disclosure, min_texts
    )

    exposed = suspects.join(revealing, "digest", "left_semi")
    terms = _locate_matches(exposed, _extract_matches(TERM_KIND, disclosure.TERM))
    marked = terms.withColumn("term", F.lower(value)).join(
        revealing, ["digest", "term"]
    )

    earlier = Window.partitionBy("digest").orderBy("start", F.desc("end"), "kind")
    reach = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    both = personal.unionByName(marked, allowMissingColumns=True)
    spans = both.withColumn("free_from", F.coalesce(reach, F.lit(0)))
    # A term within personal data needs no span of its own.
    spans = spans.filter(
        (F.col("kind") != TERM_KIND) | (F.col("end") > F.col("free_from"))
    )
    span = F.struct("start", "free_from", "end", "kind", "disclosure")
    return spans.groupBy("digest").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )


def _extract_matches(kind: str, pattern: str) -> Column:
    """An array of each match's ``kind``, its ``value`` and the length of the ``gap`` before it."""
    text = F.col("text")

    def described(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, i: F.struct(
                F.lit(kind).alias("kind"),
                value.alias("value"),
                F.length(gaps[i]).alias("gap"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        found = bind(F.split(text, pattern), lambda gaps: described(values, gaps))
        return F.when(F.size(values) > 0, found).otherwise(F.array())

    return bind(extract_matches(text, pattern), with_gaps)


def _may_contain(kind: str) -> Column:
    # Every word starts like an address, so that pattern is only tried where it can succeed.
    is_worth_trying = F.col("text").contains("@") if kind == "email" else F.lit(True)
    return is_worth_trying & F.col("text").rlike(PATTERNS[kind])


def _locate_matches(texts: DataFrame, found: Column) -> DataFrame:
    """One row of ``digest``, ``kind``, ``value``, ``start`` and ``end`` per match of each text."""
    rows = texts.select("digest", F.posexplode_outer(found).alias("number", "match"))
    rows = rows.filter("match IS NOT NULL").select("digest", "number", "match.*")
    size = F.length("value")
    end = F.sum(F.col("gap") + size).over(
        Window.partitionBy("digest", "kind").orderBy("number")
    )
    return rows.select(
        "digest", "kind", "value", (end - size).alias("start"), end.alias("end")
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        doubled = F.substr(digits, -place - 1, F.lit(1)).cast("int") * (1 + place % 2)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(index_range(F.length(digits)), F.lit(0), add) % 10 == 0


def _is_valid() -> Column:
    kind, value = F.col("kind"), F.col("value")
    n_digits = F.length(_digits(value))
    in_range = F.forall(F.split(value, r"\."), lambda part: part.try_cast("int") <= 255)
    return (
        F.when(kind == "ip", in_range)
        .when(
            kind == "card",
            n_digits.between(16, 19) & bind(_digits(value), _passes_luhn),
        )
        .when(kind == "phone", n_digits.between(8, 15))
        .otherwise(True)
    )


def _mask_spans(wide: Column, spans: Column, remove_from: float) -> Column:
    """A text in UTF-32, as a string again with a placeholder for each span."""

    def cut(start: Column, end: Column) -> Column:
        part = F.substr(
            wide, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), part), "UTF-32")

    def up_to_end(span: Column) -> Column:
        term = cut(span["start"], span["end"])
        placeholder = (
            F.when(span["end"] <= span["free_from"], "")
            .when(
                span["kind"] != TERM_KIND,
                F.format_string("[%s]", F.upper(span["kind"])),
            )
            .when(span["disclosure"] >= remove_from, "")
            .when(term.rlike(r"^\p{N}+$"), "[NUMBER]")
            .when(term.rlike(r"^\p{Lu}"), "[NAME]")
            .otherwise("[WORD]")
        )
        return F.concat(cut(span["free_from"], span["start"]), placeholder)

    rest = cut(F.array_max(spans["end"]), F.length(wide) / 4)
    return F.concat_ws("", F.transform(spans, up_to_end), rest)
