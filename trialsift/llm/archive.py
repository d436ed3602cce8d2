"""A content-addressed archive of WARC records.

An archive is a directory with two tables. ``payloads`` stores deduplicated payloads, keyed by
SHA-256. ``heads`` stores every record's headers byte for byte, with the digest of its content.
Joining the two reconstructs the original records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialsift.llm import warc
from trialsift.operators.skew import salted_join
from trialsift.session import session_settings
from trialsift.sources.workspace import SHUFFLE_CLEANUP_SETTINGS

_HEADS_SCHEMA = "head binary, is_revisit boolean, digest string"
_PAYLOADS_SCHEMA = "digest string, content binary"


def write_archive(records: DataFrame, path: str) -> None:
    """Write a DataFrame of ``head`` and ``payload`` as an archive in a new directory.

    Digests are recomputed rather than trusted: a declared hexadecimal SHA-256 that does not match
    the payload raises an error. A revisit without a payload is stored under its declared digest.
    Null payloads are treated as empty, duplicate records are kept, and empty input produces an
    empty archive. ``heads`` is written last, so an interrupted run leaves no readable archive.
    """
    header = warc.warc_header(F.col("head"))
    digest_field = F.lower(warc.field(header, "WARC-Payload-Digest"))
    parsed = records.select(
        "head",
        F.coalesce("payload", F.lit(b"")).alias("content"),
        warc.field(header, "WARC-Type").alias("type"),
        F.regexp_substr(digest_field, F.lit("(?<=^sha256:)[0-9a-f]{64}$")).alias(
            "declared"
        ),
    )
    is_revisit = F.col("type").eqNullSafe("revisit") & (F.length("content") == 0)
    computed = F.sha2("content", 256)
    declared = F.col("declared")
    digest_check = _raise_when(
        computed != declared, "a payload does not have its declared digest", declared
    )
    digest = (
        F.when(is_revisit, declared)
        .otherwise(digest_check.otherwise(computed))
        .alias("digest")
    )

    # Duplicates are dropped within each task first, so a very common payload does not cause skew.
    payloads = (
        parsed.filter(~is_revisit).select(digest, "content").dropDuplicates(["digest"])
    )
    with session_settings(records.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        payloads.write.parquet(f"{path}/payloads", compression="zstd")
    heads = parsed.select("head", is_revisit.alias("is_revisit"), digest)
    heads.write.parquet(f"{path}/heads", compression="zstd")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``head``, ``payload`` and resolved ``content`` of every archived record.

    For a revisit, the content is the referenced payload, or null if it is not in the archive;
    for any other record, it is the record's own payload. A missing payload or a digest mismatch
    raises an error.
    """
    heads = spark.read.schema(_HEADS_SCHEMA).parquet(f"{path}/heads")
    payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{path}/payloads")
    content = F.col("content")
    digest = F.col("digest")
    digest_check = _raise_when(
        F.sha2(content, 256) != digest, "a stored payload is damaged", digest
    )
    verified_payloads = payloads.withColumn("content", digest_check.otherwise(content))

    required_content = _raise_when(
        content.isNull(), "a stored payload is missing", digest
    ).otherwise(content)
    payload = F.when(F.col("is_revisit"), F.lit(b"")).otherwise(required_content)
    joined = salted_join(
        heads, verified_payloads, ["digest"], "left", spread_by=["head"]
    )
    return joined.select("head", payload.alias("payload"), "content")


def _raise_when(condition: Column, message: str, digest: Column) -> Column:
    """Build a ``when`` that fails the job on ``condition``; chain ``otherwise`` for the value."""
    return F.when(condition, F.raise_error(F.concat(F.lit(f"{message}: "), digest)))
