import gzip
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tests.helpers import collect_row_counts, create_df
from trialsift.llm import archive, warc

PAGES_SCHEMA = "page_id bigint, url string, html string, digest string"
LONG = "é" * 50
TRICKY = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n" * 100_000

ROWS = [
    (5, "http://example.org/5", LONG),
    (-3, None, LONG),
    (7, "http://example.org/ a\r\nWARC-Type: x", LONG),
    (7, "http://example.org/ a\r\nWARC-Type: x", LONG),
    (None, "http://example.org/", LONG),
    (8, "", "x" * 99),
    (9, "", "x" * 99),
    (10, "http://example.org/ü", None),
    (11, "http://example.org/", TRICKY),
]


def test_duplicates_of_at_least_100_bytes_become_revisits_of_smallest_id(
    spark, either_join
):
    records = warc.build_page_records(create_df(spark, ROWS, PAGES_SCHEMA))
    header = warc.warc_header(records["head"])
    header_fields = records.select(
        warc.extract_page_id(header, "WARC-Record-ID"),
        warc.field(header, "WARC-Type"),
        warc.extract_page_id(header, "WARC-Refers-To"),
    )
    revisits = [(page_id, "revisit", -3) for page_id in (5, 7, 7, None)]
    responses = [(page_id, "response", None) for page_id in (-3, 8, 9, 10, 11)]
    assert collect_row_counts(header_fields) == Counter(revisits + responses)


def test_archive_round_trips_records_and_deduplicates_payloads(spark, tmp_path):
    records = warc.build_page_records(create_df(spark, ROWS, PAGES_SCHEMA))
    archive.write_archive(records, f"{tmp_path}/archive")
    restored = archive.read_archive(spark, f"{tmp_path}/archive")
    assert collect_row_counts(restored.drop("content")) == collect_row_counts(records)
    assert collect_row_counts(restored.select("content")) == Counter(
        ((row[2] or "").encode(),) for row in ROWS
    )
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 4

    warc.write_files(restored, f"{tmp_path}/files")
    assert collect_row_counts(
        warc.read_files(spark, f"{tmp_path}/files")
    ) == collect_row_counts(records)


def test_external_warc_file_is_restored_byte_for_byte(spark, tmp_path):
    image = bytes(range(256))
    resource = (
        b"warc-type:  resource\r\nX-Note: \xff\r\ncontent-length: 256\r\n\r\n" + image
    )
    revisit = b"WARC-Type: revisit\r\nWARC-Payload-Digest: sha1:AB\r\nContent-Length: 0\r\n\r\n"
    originals = [b"WARC/1.0\r\n%b\r\n\r\n" % record for record in (resource, revisit)]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, originals)))
    archive.write_archive(
        warc.read_files(spark, f"{tmp_path}/crawl.warc.gz"), f"{tmp_path}/out"
    )
    restored = archive.read_archive(spark, f"{tmp_path}/out").select(
        warc.record_bytes(), "content"
    )
    assert collect_row_counts(restored) == Counter(zip(originals, [image, None]))


def test_raises_on_digest_mismatch_or_corrupted_payload(spark, tmp_path):
    records = warc.build_page_records(create_df(spark, ROWS[:1], PAGES_SCHEMA))
    # The payloads are corrupted on purpose for this test.
    mismatched_records = records.selectExpr("head", "binary('forged') AS payload")
    with pytest.raises(PySparkException, match="declared digest"):
        archive.write_archive(mismatched_records, f"{tmp_path}/forged")

    archive.write_archive(records, f"{tmp_path}/sound")
    spark.read.parquet(f"{tmp_path}/sound/heads").write.parquet(
        f"{tmp_path}/damaged/heads"
    )
    payloads = spark.read.parquet(f"{tmp_path}/sound/payloads")
    corrupted_payloads = payloads.selectExpr("digest", "binary('x') AS content")
    corrupted_payloads.write.parquet(f"{tmp_path}/damaged/payloads")
    with pytest.raises(PySparkException, match="damaged"):
        archive.read_archive(spark, f"{tmp_path}/damaged").collect()


def test_empty_input(spark, tmp_path):
    archive.write_archive(
        warc.build_page_records(create_df(spark, [], PAGES_SCHEMA)), str(tmp_path)
    )
    assert archive.read_archive(spark, str(tmp_path)).isEmpty()
