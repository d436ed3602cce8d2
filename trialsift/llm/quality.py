"""Quality filtering of documents that are statistical outliers for their language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialsift.llm import mcd
from trialsift.llm.corpus import text_or_empty
from trialsift.llm.text_statistics import compute_text_statistics
from trialsift.operators.skew import LookupTable
from trialsift.sources.workspace import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_WHOLE_CORPUS = "corpus"


def evaluate_quality(
    docs: DataFrame,
    confidence: float = 0.999,
    support: float = 0.75,
    min_group_size: int = 30,
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``distance``.

    Statistics come from ``compute_text_statistics``. A text fails the base rules if it has fewer
    than 20 words or more than 30% repeated words. The rest are scored against the minimum
    covariance determinant (MCD) estimate for their ``lang`` and ``source``, which is fitted on a
    ``support`` fraction of the group and is therefore robust to outliers. A text is kept unless its
    squared Mahalanobis ``distance`` exceeds the chi-square quantile at ``confidence``.

    Duplicate texts and rows count once per source and get the same result, so a heavily duplicated
    low-quality text cannot skew the estimate. Sources with fewer than ``min_group_size`` texts are
    pooled by language. An undersized pool falls back to its whole language, and an undersized
    language to the whole corpus. Only if the corpus itself has fewer than ``min_group_size`` texts
    is there no estimate, in which case they are kept with a null distance.

    A null language or source is treated as a regular value. Null and empty texts fail the base
    rules. Other columns are ignored, and empty input returns an empty result.
    """
    features, noise_floors = zip(*_scaled_features(), strict=True)
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    keyed = docs.select(
        "doc_id", "lang", "source", "text", F.xxhash64(text_or_empty()).alias("id")
    )
    stats = materialize(
        compute_text_statistics(keyed, keep=["doc_id", "lang", "source", "id"])
    )
    checked = stats.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )
    origin = F.when(~F.col("base_failed"), F.to_json(F.struct("lang", "source")))
    model_columns = {"origin": origin, "point": F.array(*features)}

    distinct = checked.filter("NOT base_failed").drop("doc_id").distinct()
    texts = materialize(
        distinct.withColumns(model_columns).select("lang", "id", *model_columns)
    )
    groups = LookupTable(
        materialize(_assign_reference_groups(texts, min_group_size)), ["origin"]
    )
    members = LookupTable(
        materialize(_reference_group_members(groups.table)), ["origin"]
    )
    points = materialize(
        members.join(texts, "inner", ["id"]).select("group", "id", "point")
    )
    estimates = mcd.fit_estimates(points, noise_floors, support)

    rows = groups.join(
        checked.withColumns({"id": F.col("doc_id"), **model_columns}), "left", ["id"]
    )
    is_outlier = F.col("squared_distance") > mcd.chi_square_quantile(
        confidence, len(noise_floors)
    )
    return mcd.with_distance(rows, estimates, len(noise_floors)).select(
        *checked.drop("lang", "source", "id").columns,
        (~F.col("base_failed") & ~F.coalesce(is_outlier, F.lit(False))).alias("kept"),
        F.sqrt("squared_distance").alias("distance"),
    )


def _scaled_features() -> list[tuple[Column, float]]:
    """Return each variance-stabilized feature with its noise floor (a negligible deviation)."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))

    def arcsine_ratio(numerator: str, denominator: str) -> Column:
        return F.asin(F.sqrt(ratio(numerator, denominator)))

    return [
        (F.log1p("n_words"), 0.75),
        (F.log1p(ratio("word_chars", "n_words")), 0.05),
        (arcsine_ratio("n_symbols", "word_chars"), 0.05),
        (arcsine_ratio("n_capitals", "word_chars"), 0.05),
        (arcsine_ratio("n_dup_lines", "n_lines"), 0.15),
        (arcsine_ratio("n_repeat_words", "n_words"), 0.2),
    ]


def _assign_reference_groups(texts: DataFrame, min_group_size: int) -> DataFrame:
    """Map each ``origin`` to the reference ``group`` its texts are scored against, if any."""
    sizes = texts.groupBy(
        "origin", F.to_json(F.array("lang")).alias("language")
    ).count()
    is_small = F.col("count") < min_group_size
    totals = sizes.groupBy("language").agg(
        F.sum("count").alias("in_language"),
        F.sum(F.when(is_small, F.col("count"))).alias("in_pool"),
    )
    group = (
        F.when(~is_small, F.col("origin"))
        .when(F.col("in_pool") >= min_group_size, F.concat(F.lit("pool "), "language"))
        .when(F.col("in_language") >= min_group_size, F.col("language"))
        .when(F.lit(texts.count() >= min_group_size), _WHOLE_CORPUS)
    )
    return sizes.join(totals, "language").select(
        "origin", "language", group.alias("group")
    )


def _reference_group_members(groups: DataFrame) -> DataFrame:
    """Map each ``origin`` to every ``group`` in use whose estimate is fitted on its texts."""
    parent_groups = F.array_distinct(F.array("group", "language", F.lit(_WHOLE_CORPUS)))
    candidates = groups.select("origin", F.explode(parent_groups).alias("group"))
    return candidates.join(groups.select("group").distinct(), "group", "left_semi")
