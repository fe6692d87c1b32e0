from __future__ import annotations

import itertools
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import jobs
from tallyhouse.llm.curve import compute_hilbert_keys
from tallyhouse.llm.packing import assemble_sequences, pack_along_curve
from tallyhouse.llm.tokenizing import CorpusTokenizer
from tests.llm.corpora import (
    bag,
    documents,
    make_near_duplicate,
    make_edge_case_texts,
    generate_prose,
    with_conflicting_columns,
)

_FRAGMENTS = [*" " * 6, *"\n\t\r\x1c\x85\xa0 　", *"ab1.'<é漢😀", "'s", "<|endoftext|>"]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(_FRAGMENTS)).map("".join), min_size=1, max_size=4
)


def pack(df, **options):
    return pack_along_curve(df, jobs.default_tokenizer_path(), end_id=1, **options)


def reference_token_ids(texts, tokenizer_path=None) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path or jobs.default_tokenizer_path())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def sort_and_check_chunks(chunks_df, sequence_length: int):
    """Return the chunks in packed order, asserting that they fill their sequences contiguously."""
    rows = sorted(chunks_df.collect(), key=lambda row: (row.sequence_id, row.offset))
    position = 0
    for row in rows:
        assert (row.sequence_id, row.offset) == divmod(position, sequence_length)
        assert 0 < row.length <= sequence_length - row.offset
        position += row.length
    return rows


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    path = Path(jobs.default_tokenizer_path()).with_name(name)
    tokenizer = CorpusTokenizer(path.read_text("utf-8"), 1)
    reference = Tokenizer.from_file(str(path))

    @settings(deadline=None, max_examples=400)
    @given(edge_case_texts)
    @example(
        [
            " " * 1_200_000 + "a",
            "".join(f" {chr(codepoint)}'s" for codepoint in range(0xD800)),
        ]
    )
    def assert_ids_match(texts):
        ids, offsets = tokenizer.encode([text.encode() for text in texts])
        expected = [
            [*reference.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_ids_match()


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    points = np.array(list(itertools.product(range(1 << bits), repeat=dimensions))).T
    keys = compute_hilbert_keys(points, bits)
    assert sorted(keys) == list(range(points.shape[1]))
    assert (np.abs(np.diff(points[:, np.argsort(keys)])).sum(axis=0) == 1).all()


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark):
    df = with_conflicting_columns(documents(spark, make_edge_case_texts()))
    rows = sort_and_check_chunks(pack(df, sequence_length=100), 100)
    unpacked = []
    for row in rows:
        if row.start == 0:
            unpacked.append([row.doc_id, row.doc_tokens])
        assert unpacked[-1][:2] == [row.doc_id, row.doc_tokens]
        assert len(unpacked[-1]) - 2 == row.start
        unpacked[-1] += np.frombuffer(row.token_ids, "<u4").tolist()
    doc_ids, texts = zip(*make_edge_case_texts())
    assert bag(unpacked) == bag(
        (doc_id, len(tokens), *tokens)
        for doc_id, tokens in zip(doc_ids, reference_token_ids(texts))
    )
    assert (
        sort_and_check_chunks(pack(df.repartition(3), sequence_length=100), 100) == rows
    )


def test_near_duplicates_are_packed_adjacently(spark):
    texts = [
        (doc_id, make_near_duplicate(generate_prose(doc_id % 20, 300), doc_id))
        for doc_id in range(200)
    ]
    rows = sort_and_check_chunks(pack(documents(spark, texts)), 2048)
    cluster_ids = [row.doc_id % 20 for row in rows if row.start == 0]
    assert sum(a == b for a, b in zip(cluster_ids, cluster_ids[1:])) > 150


@pytest.mark.parametrize(("empty_texts", "last_length"), [(12, 4), (13, 8)])
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, empty_texts, last_length
):
    chunks_df = pack(
        documents(spark, [(n, "") for n in range(empty_texts)]), sequence_length=8
    )
    full_seq, last_seq = sorted(
        assemble_sequences(chunks_df, pad_id=50256, sequence_length=8).collect()
    )
    assert (full_seq.n_tokens, full_seq.piece_offsets) == (8, list(range(8)))
    expected = ([1] * (empty_texts - 8) + [50256] * 8)[:last_length]
    assert np.frombuffer(last_seq.token_ids, "<u4").tolist() == expected


def test_empty_table(spark):
    assert pack(documents(spark, [])).collect() == []


def test_job_on_sample_documents(spark, sample_dir):
    texts = dict(
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    tokens_by_doc = dict(zip(texts, reference_token_ids(texts.values())))
    rows = sort_and_check_chunks(jobs.packed_pieces(spark, sample_dir), 2048)
    for row in rows:
        chunk = np.array(
            tokens_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert (row.ids_crc32, row.doc_tokens) == (
            zlib.crc32(chunk),
            len(tokens_by_doc[row.doc_id]),
        )
    assert sum(row.length for row in rows) == sum(map(len, tokens_by_doc.values()))
