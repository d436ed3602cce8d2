"""Jobs that run each corpus operator on a data directory with production settings.

Each job returns a compact per-row summary, with counts and digests instead of texts and token ids,
so that runs can be audited and compared.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsift.llm import (
    archive,
    decontamination,
    jaccard,
    language,
    packing,
    pii,
    quality,
    sharding,
    substrings,
    tokens,
    toxicity,
    warc,
)
from trialsift.llm.lattice import Vocabulary
from trialsift.operators.skew import LookupTable
from trialsift.sources.tables import read_table
from trialsift.sources.workspace import materialize, new_folder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.3
N_SHARDS = 16

BATCH_SIZE_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, and the default size is 64 MiB.
    """
    spark.conf.set(BATCH_SIZE_CONF_KEY, spark.conf.get(BATCH_SIZE_CONF_KEY, "4m"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning single-file input since it may have only one row group."""
    use_small_batches(spark)
    docs = read_table(spark, data_dir, "documents")
    is_single_file = len(docs.inputFiles()) == 1
    return (
        docs.repartition(spark.sparkContext.defaultParallelism)
        if is_single_file
        else docs
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def train_language_model(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> language.LanguageModel:
    """Train the language model on labelled documents, excluding the holdout set."""
    vocabulary = Vocabulary.from_ranks(
        tokenizer_file(LANGUAGE_VOCABULARY, tokenizer_dir)
    )
    return language.train_model(docs.filter(~is_held_out()), vocabulary)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's packed position and the CRC-32 of its token ids."""
    tokenizer_path = tokenizer_file(TRAINING_TOKENIZER, tokenizer_dir)
    pieces = tokens.tokenize_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document statistics and check for outliers within each language and source."""
    return quality.evaluate_quality(read_documents(spark, data_dir)).drop(
        "n_lines", "n_capitals"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``pages`` as WARC records, then read them back and return their metadata."""
    output = output or new_folder(spark, "archived_pages")
    archive.write_archive(
        warc.build_page_records(read_table(spark, data_dir, "pages")), output
    )
    records = archive.read_archive(spark, output)
    header = F.col("header")
    return records.withColumn("header", warc.warc_header(warc.record_bytes())).select(
        warc.extract_page_id(header, "WARC-Record-ID").alias("page_id"),
        F.length("content").cast("bigint").alias("payload_bytes"),
        F.sha2("content", 256).alias("payload_digest"),
        warc.field(header, "WARC-Type").alias("record_type"),
        warc.extract_page_id(header, "WARC-Refers-To").alias("refers_to"),
    )


def predicted_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language using a model fitted on the 75% training split."""
    docs = read_documents(spark, data_dir)
    prediction = language.predict_language(
        F.col("text"), train_language_model(docs, tokenizer_dir)
    )
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("found")
    )
    return scored.select("doc_id", "held_out", "found.*")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document's tokens in 4096-token training sequences."""
    return build_packing_plan(read_documents(spark, data_dir), tokenizer_dir)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on the positives in ``labels``.

    Negative labels are used only to estimate the class prior.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    doc_labels = labels.groupBy("doc_id").agg(F.max(F.col("toxic") == 1).alias("toxic"))
    label_lookup = LookupTable(materialize(doc_labels), ["doc_id"])
    training_docs = label_lookup.join(
        docs.filter(~is_held_out()), "left", spread_by=["text"]
    )
    model = toxicity.train_model(training_docs, F.col("toxic"), prior=F.col("toxic"))

    score = toxicity.predict_toxicity(F.col("text"), model).alias("score")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's overlap with ``benchmark`` passages: matched words and items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    overlap = decontamination.find_overlap(read_documents(spark, data_dir), benchmark)
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates, identifying each group by its smallest document id."""
    return jaccard.near_duplicate_groups(read_documents(spark, data_dir))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 16 shards of equal row count, co-locating identical texts."""
    assignments = sharding.shard_documents(
        read_table(spark, data_dir, "documents"), N_SHARDS
    )
    return assignments.select(
        "doc_id",
        (F.col("n_bytes") + 1).alias("size"),
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of PII and of terms that could disclose it."""

    def format_spans(kind: str) -> Column:
        matches = F.filter("spans", lambda span: span["kind"] == kind)
        return F.transform(
            matches, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    def concat_spans(kinds: list[str]) -> Column:
        return F.concat_ws(",", *map(format_spans, kinds))

    return pii.find_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(format_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.PATTERNS
        ],
        F.sha2(concat_spans(list(pii.PATTERNS)), 256).alias("base_sha256"),
        concat_spans(pii.KINDS).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's removed word count and text digest."""
    cleaned = substrings.remove_repeats(read_documents(spark, data_dir))
    return cleaned.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")
