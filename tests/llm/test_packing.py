"""Test sequence packing with exact tokenizer round trips and a brute-force check of the sum-of-squares rule."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pedalflow.llm import packing, queries, tokenizing
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    count_rows_by_value,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_stored_rows,
)


def compute_reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer_path())
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids), ids[start : start + capacity].tobytes()


def get_contiguous_fill_lengths(chunks):
    fill_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == fill_lengths[chunk.sequence_id]
        fill_lengths[chunk.sequence_id] += chunk.length
    return list(fill_lengths.values())


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_token_ids(file, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 3000)
    path = Path(os.environ["TOKENIZER_DIR"], file)
    rng = Random(1)
    fragments = [
        *"ab1é.,'  \n\n\t\r  \x1c\x85!",
        "'s",
        "'ll",
        "...",
        " the",
        "\U0001f6b2",
        "<|endoftext|>",
    ]
    reference = Tokenizer.from_file(str(path))
    batched = tokenizing.BatchTokenizer(path.read_text("utf-8"))
    random_batches = (
        ["".join(rng.choices(fragments, k=20)) for _ in range(500)] for _ in range(8)
    )
    for texts in ([""], EDGE_CASE_TEXTS[1:], *random_batches):
        ids, offsets = batched.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_chunk_placement_minimizes_sum_of_squares():
    def sum_of_squares(fill_lengths):
        return sum(
            count**2 for level, count in Counter(fill_lengths).items() if 0 < level < 12
        )

    rng = Random(2)
    packer = packing.SumOfSquaresPacker(12)
    fill_lengths = []
    for length in rng.choices(range(1, 13), k=300):
        candidates = [*fill_lengths, 0]
        min_cost = min(
            sum_of_squares([*candidates[:i], level + length, *candidates[i + 1 :]])
            for i, level in enumerate(candidates)
            if level + length <= 12
        )
        sequence_id, offset = packer.place(length)
        assert offset == candidates[sequence_id]
        fill_lengths[sequence_id : sequence_id + 1] = [offset + length]
        assert sum_of_squares(fill_lengths) == min_cost
    with pytest.raises(ValueError, match="does not fit"):
        packer.place(13)


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "DOCUMENTS_PER_STREAM", 6)
    docs_df = make_documents_df(spark, make_edge_case_rows())
    packed_df = packing.pack_documents(
        docs_df, queries.default_tokenizer_path(), capacity=96
    )
    chunks = packed_df.collect()
    assert Counter((c.doc_id, c.start, c.doc_tokens, c.ids) for c in chunks) == Counter(
        compute_reference_chunks(make_edge_case_rows(), 96)
    )
    assert max(get_contiguous_fill_lengths(chunks)) == 96
    repartitioned_df = packing.pack_documents(
        docs_df.repartition(5), queries.default_tokenizer_path(), capacity=96
    )
    assert count_rows_by_value(repartitioned_df) == count_rows_by_value(packed_df)
    assert count_rows_by_value(packed_df.where("doc_id = 31"), "offset") == Counter(
        (c.offset,) for c in chunks if c.doc_id == 31
    )

    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 96, pad_id=7).collect()
    }
    assert all(
        sequences[c.sequence_id].ids[4 * c.offset :].startswith(c.ids) for c in chunks
    )
    for row in sequences.values():
        padding = [] if row.n_tokens.bit_count() == 1 else [7] * (96 - row.n_tokens)
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == padding


def test_long_documents_are_distributed_across_streams(spark, monkeypatch):
    assert (
        packing.estimate_stream_count(
            spark.range(300).selectExpr("repeat(string(id % 10), 1000000) AS text")
        )
        == 3
    )

    rows = [(n, generate_prose(n, 3000)) for n in range(2)]
    monkeypatch.setattr(
        packing, "TEXT_BYTES_PER_STREAM", sum(len(text) for _, text in rows) // 3
    )
    chunks = packing.pack_documents(
        make_documents_df(spark, rows), queries.default_tokenizer_path(), capacity=96
    ).collect()
    assert {c.sequence_id % 4 for c in chunks} == {0, 1, 2, 3} and max(
        get_contiguous_fill_lengths(chunks)
    ) == 96
    assert Counter((c.doc_id, c.start, c.doc_tokens, c.ids) for c in chunks) == Counter(
        compute_reference_chunks(rows, 96)
    )


def test_empty_input_produces_no_chunks(spark):
    assert packing.pack_documents(
        make_documents_df(spark, []), queries.default_tokenizer_path()
    ).isEmpty()


def test_corpus_packing_matches_reference_and_fills_sequences(spark, corpus):
    chunks = queries.packed_pieces(spark, corpus).collect()
    expected = compute_reference_chunks(
        read_stored_rows(corpus, "documents", "doc_id", "text"), 2048
    )
    actual = Counter((c.doc_id, c.start, c.doc_tokens, c.ids_crc32) for c in chunks)
    assert actual == Counter((*chunk[:3], zlib.crc32(chunk[3])) for chunk in expected)
    fill_lengths = get_contiguous_fill_lengths(chunks)
    assert max(fill_lengths) == 2048 and sum(fill_lengths) > 0.98 * 2048 * len(
        fill_lengths
    )
