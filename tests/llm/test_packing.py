import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.helpers import collect_row_counts, create_df
from tests.llm.samples import create_documents_df, edge_case_rows, random_text
from trialsift.llm import jobs, packing, tokens

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

PIECES_SCHEMA = "doc_id bigint, length bigint, item string, offset string"


def sequence_lengths(packed_rows):
    """Assert that the sequences have no gaps or overlaps, and return their lengths."""
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length or 0
    return list(end_offsets.values())


@pytest.mark.parametrize("name", [jobs.TRAINING_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "_CHUNK_BYTES", 2000)
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 300)
    texts = [
        "it's <|endoftext|>a \u0301e\u0301 ΟΔΟΣ 12\x0b3\x1c4",
        random_text(0, 50_000),
    ]
    rows = [
        *enumerate(texts + [random_text(i, 90, "bb") for i in range(80)]),
        *edge_case_rows("a " * 63),
    ]
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file(name))
    expected = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 64)):
            piece = token_ids[start : start + 64]
            expected[doc_id, piece_index, start, len(piece), piece.tobytes()] += 1
    pieces = tokens.tokenize_pieces(
        create_documents_df(spark, rows), jobs.tokenizer_file(name), 64, 1
    )
    assert collect_row_counts(pieces) == expected


def test_best_fit_selects_tightest_bin():
    assert packing.best_fit([6, 7, 3, 4, 10], 10) == ([0, 1, 1, 0, 4], [0, 0, 7, 6, 0])
    with pytest.raises(ValueError, match="does not fit"):
        packing.best_fit([11], 10)


def test_merging_partial_bins_yields_near_optimal_sequence_count(spark):
    rng = random.Random(0)
    rows = [(i // 2, rng.randint(1, 12), "extra", "old") for i in range(600)] + [
        (None,) * 4
    ]
    packed_rows = packing.pack(
        create_df(spark, rows, PIECES_SCHEMA), 1000, items_per_task=20
    ).collect()
    assert Counter(row[:3] for row in packed_rows) == Counter(row[:3] for row in rows)
    lengths = sequence_lengths(packed_rows)
    assert max(lengths) <= 1000
    assert len(lengths) <= math.ceil(sum(lengths) / 1000) + 1


def test_merging_terminates_when_no_bins_can_be_combined(spark):
    pieces = create_df(spark, [(i, 60) for i in range(50)], PIECES_SCHEMA)
    assert (
        sequence_lengths(packing.pack(pieces, 100, items_per_task=10).collect())
        == [60] * 50
    )


def test_documents_round_trip_through_packed_sequences(spark):
    docs = create_documents_df(spark, [(i, random_text(i, i)) for i in range(40)])
    pieces = tokens.tokenize_pieces(
        docs, jobs.tokenizer_file(jobs.TRAINING_TOKENIZER), 256, 1
    )
    unpacked = {}
    for row in packing.assemble_sequences(packing.pack(pieces, 256)).collect():
        parts = np.split(np.frombuffer(row.ids, tokens.TOKEN_ID_DTYPE), row.offsets[1:])
        unpacked |= {doc_id: part.tobytes() for doc_id, part in zip(row.doc_ids, parts)}
    assert unpacked == dict(pieces.select("doc_id", "ids").collect())


def test_empty_input(spark):
    assert jobs.build_packing_plan(create_documents_df(spark, [])).isEmpty()
