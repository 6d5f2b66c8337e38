"""Tests for tokenization against the reference tokenizer, and for token file and sequence packing round trips."""

import os
import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows
from tillwatch.llm import bin_search, queries, tokenizing
from tillwatch.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tillwatch.llm.token_files import Shard, read_token_files, write_token_files
from tillwatch.llm.tokenizing import Encoder, Vocabulary

WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000"
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE_CHARS,
    *".,!'asé日😀1_",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def library(name: str = tokenizing.DEFAULT_VOCABULARY) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@cache
def standard_encoder() -> Encoder:
    return Encoder(Vocabulary())


def encode_with_reference(text: str | None, *suffix_ids: int) -> list[int]:
    return [*library().encode(text or "", add_special_tokens=False).ids, *suffix_ids]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


def build_expected_chunks(doc_id: int, text: str | None, capacity: int) -> list[tuple]:
    ids = encode_with_reference(text, 0)
    ends = list(range(len(ids), 0, -capacity))[::-1]
    spans = enumerate(zip([0, *ends], ends))
    return [
        (doc_id, chunk_index, start, end - start, as_bytes(ids[start:end]))
        for chunk_index, (start, end) in spans
    ]


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
        | st.text(),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_texts(standard_encoder(), texts) == [
        encode_with_reference(text) for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 3000)
    for text in (generate_text(20_000, 1), generate_text(9, 2), generate_text(300, 3)):
        assert encode_texts(standard_encoder(), [text]) == [encode_with_reference(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    name = "word_bpe_49k.json"
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    vocabulary = Vocabulary(str(Path(os.environ["TOKENIZER_DIR"], name)))
    assert Vocabulary().by_words and not vocabulary.by_words
    assert encode_texts(Encoder(vocabulary), texts) == [
        library(name).encode(t, add_special_tokens=False).ids for t in texts
    ]


@pytest.mark.parametrize(("end_id", "id_bytes"), [(2, 2), (70_000, 4)])
def test_token_files_store_documents_in_id_order(spark, tmp_path, end_id, id_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(150_000, 1),
        *(generate_text(size, size) for size in range(1, 40)),
    ]
    rows = [
        (None, "no id"),
        *((2**40 * (n - 9), text) for n, text in enumerate(texts)),
        *[(2**62, "again")] * 30,
    ]
    output_dir = tmp_path / "odd name é%20"
    docs_df = with_conflicting_columns(
        documents(spark, random.Random(1).sample(rows, len(rows)))
    )
    manifest = (
        write_token_files(docs_df, str(output_dir), end_id)
        .orderBy("shard_no")
        .collect()
    )
    ids = [encode_with_reference(text, end_id) for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, start, len(tokens), as_bytes(tokens))
        for (doc_id, _), start, tokens in zip(rows, starts, ids)
    ]
    assert [
        tuple(row)
        for row in read_token_files(spark, str(output_dir)).orderBy("start").collect()
    ] == expected

    flat_ids = np.concatenate(
        [
            np.memmap(output_dir / f"{entry.name}.bin", f"<u{id_bytes}", "r")
            for entry in manifest
        ]
    )
    assert flat_ids.tolist() == [token for tokens in ids for token in tokens]
    assert max(entry.documents for entry in manifest) < 30
    assert Shard(output_dir.as_uri(), manifest[-1].asDict())[-1].tolist() == ids[-1]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), end_id)
    # Deliberately truncate the shard so that its size no longer matches the manifest.
    (output_dir / f"{manifest[0].name}.bin").write_bytes(b"\0" * 4)
    with pytest.raises(OSError, match="sizes that the manifest states"):
        Shard(output_dir.as_uri(), manifest[0].asDict())


def test_empty_input_produces_empty_dataset_and_no_sequences(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), 2)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    assert (
        assemble_sequences(
            pack_chunks(chunk_documents(documents(spark, []), 8, 0), 8)
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    ("bins", "capacity"),
    [
        ([[6], [3], [1]], 10),
        ([[5, 4], [3, 3, 3], [2]], 10),
        ([[10, 9], [6, 4, 8], [3]], 20),
    ],
    ids=["moves", "one for one", "two for one"],
)
def test_moves_and_swaps_eliminate_a_bin(bins, capacity):
    sizes = [size for items in bins for size in items]
    item_ids = iter(range(99))
    improved = bin_search.improve_packing(
        [[next(item_ids) for _ in items] for items in bins], sizes, capacity
    )
    assert [sum(sizes[item] for item in items) for items in improved] == [capacity] * (
        sum(sizes) // capacity
    )


def test_local_search_uses_fewer_bins_than_best_fit_on_hard_input():
    lengths = np.random.default_rng(5).integers(400, 1100, 3000)
    bins = bin_search.pack_items(lengths, 2048)
    assert sorted(item for items in bins for item in items) == list(range(3000))
    assert max(lengths[items].sum() for items in bins) <= 2048
    assert len(bins) < 0.98 * len(
        bin_search.best_fit_decreasing(lengths.tolist(), 2048)
    )


def test_sequences_contain_each_chunk_once_without_gaps(spark):
    short_texts = [generate_text(n % 37 + 1, n) for n in range(300)]
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(20_000, 1),
        *short_texts,
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(-1, "again")] * 150]
    chunks_df = chunk_documents(with_conflicting_columns(documents(spark, rows)), 64, 0)
    packed_df = pack_chunks(
        with_conflicting_columns(chunks_df), 64, pieces_per_group=150
    )
    expected = [
        chunk
        for doc_id, text in rows
        for chunk in build_expected_chunks(doc_id, text, 64)
    ]
    assert Counter(collect_sorted_rows(packed_df, *chunks_df.columns)) == Counter(
        expected
    ) and preserves_conflicting_columns(packed_df)

    sequences = assemble_sequences(packed_df).collect()
    ids_by_chunk = {chunk[:2]: chunk[4] for chunk in expected}
    assert sum(len(sequence.pieces) for sequence in sequences) == len(expected)
    assert len(sequences) <= sum(chunk[3] for chunk in expected) / 64 + 4
    for sequence in sequences:
        offsets, lengths, *_ = zip(*sequence.pieces)
        assert [*offsets, sequence.length] == list(
            accumulate(lengths, initial=0)
        ) and sequence.length <= 64
        assert sequence.ids == b"".join(
            ids_by_chunk[chunk.doc_id, chunk.piece] for chunk in sequence.pieces
        )


def test_packing_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(make_df(spark, "length int", [(8,), (9,), (0,), (None,)]), 8)


def test_query_checksums_match_reference_token_ids(spark, tiny_tables):
    docs_pdf = pd.read_parquet(f"{tiny_tables}/documents.parquet").sort_values("doc_id")
    ids = [encode_with_reference(text, 2) for text in docs_pdf.text]
    expected = zip(
        docs_pdf.doc_id,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, map(as_bytes, ids)),
    )
    assert collect_sorted_rows(
        queries.token_file_round_trip(spark, tiny_tables)
    ) == list(expected)
    chunks = [
        chunk
        for doc_id, text in zip(docs_pdf.doc_id, docs_pdf.text)
        for chunk in build_expected_chunks(doc_id, text, 2048)
    ]
    packed_rows = collect_sorted_rows(queries.packed_sequences(spark, tiny_tables))
    assert [row[:5] for row in packed_rows] == [
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    ]
    assert len({row[5] for row in packed_rows}) <= sum(map(len, ids)) / 2048 + 2
