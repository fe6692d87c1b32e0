from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jobs
from tallyhouse.llm.anchors import segments
from tallyhouse.llm.bwt import (
    compute_bounded_lcp,
    find_repeat_starts,
    build_suffix_array,
)
from tallyhouse.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpora import (
    bag,
    documents,
    make_edge_case_texts,
    generate_prose,
    with_conflicting_columns,
)

small_alphabet_bytes = st.lists(st.sampled_from(b"\x00a\xff"), max_size=60).map(bytes)


def brute_force_substring_dedup(
    texts: list[str | None], min_length: int
) -> list[tuple[tuple, bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(data[i : i + min_length]) for i in range(len(data) - min_length + 1)]
        for data in encoded
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    results = []
    for data, doc_hashes in zip(encoded, window_hashes):
        removal_mask = bytearray(len(data))
        for i, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                removal_mask[i : i + min_length] = b"\1" * min_length
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        )
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((tuple((run[0], run[-1] + 1) for run in runs), kept_bytes))
    return results


def assert_matches_brute_force(df, texts, min_length, **options):
    rows = remove_repeated_substrings(df, min_length=min_length, **options).collect()
    expected = brute_force_substring_dedup([text for _, text in texts], min_length)
    assert bag(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in rows
    ) == bag((doc_id, *result) for (doc_id, _), result in zip(texts, expected))
    return rows


@settings(deadline=None)
@given(small_alphabet_bytes.filter(len), st.integers(1, 20))
def test_bounded_lcp_matches_brute_force(text, limit):
    symbols = np.frombuffer(text, np.uint8).astype(np.uint16)
    suffix_array = build_suffix_array(symbols, limit)
    prefixes = [(text * (limit + 1))[i : i + limit] for i in suffix_array]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *(len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
        0,
    ]
    assert compute_bounded_lcp(symbols[suffix_array - 1], limit).tolist() == expected


@settings(deadline=None)
@given(st.lists(small_alphabet_bytes, min_size=1, max_size=5), st.integers(1, 12))
def test_matches_do_not_cross_string_boundaries(strings, length):
    windows = [data[i : i + length] for data in strings for i in range(len(data) + 1)]
    expected = [
        len(window) == length and windows.count(window) > 1 for window in windows
    ]
    assert find_repeat_starts(strings, length).tolist() == expected


@settings(deadline=None)
@given(small_alphabet_bytes, st.integers(1, 10), st.integers(0, 6))
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    data, ngram_size, extra_bytes
):
    window_size = ngram_size + extra_bytes
    starts = []
    anchor_by_window = {}
    for start, stop, anchor, _ in segments(data, window_size, ngram_size):
        for i in range(start, stop - window_size + 1):
            starts.append(i)
            assert (
                anchor_by_window.setdefault(data[i : i + window_size], anchor) == anchor
            )
    assert starts == list(range(len(data) - window_size + 1))


def test_periodic_texts_produce_few_distinct_segments():
    texts = [b"tick " * count for count in range(100, 3000, 7)]
    distinct_segments = {
        data[start:stop]
        for data in texts
        for start, stop, *_ in segments(data, 400, 100)
    }
    assert sum(map(len, distinct_segments)) < sum(map(len, texts)) / 50


def test_edge_case_rows_and_repeats_at_min_length(spark):
    passage = "".join(random.Random(1).choices("abcdefgh ", k=799))
    texts = [
        *make_edge_case_texts(),
        (20, f"<{passage[:400]}>"),
        (21, f"[[{passage[:400]}]]"),
        (22, f"<{passage[400:]}>"),
        (23, f"[[{passage[400:]}]]"),
        (24, "z" * 400),
        (25, "y" * 401),
        (26, "start " + "tick tock " * 5000 + "end"),
        (27, f"é{generate_prose(27)}é"),
        (28, f"©{generate_prose(27)}è"),
    ]
    rows = assert_matches_brute_force(
        with_conflicting_columns(documents(spark, texts)), texts, 400
    )
    text_by_id = {row.doc_id: row.kept_text for row in rows}
    assert (
        text_by_id[1],
        text_by_id[20],
        text_by_id[24],
        text_by_id[25],
        text_by_id[27],
    ) == ("", "<>", "z" * 400, "", "é")
    assert (text_by_id[22], text_by_id[26]) == (f"<{passage[400:]}>", "startend")
    assert {(row.key, row.spans, row["a.b"]) for row in rows} == {("mine",) * 3}


def test_splitting_skewed_anchors_preserves_matches(spark):
    rng = random.Random(2)

    def generate_noise() -> str:
        return "".join(rng.choices("xyz", k=rng.randint(0, 30)))

    shared_line = "a line that every document has in it"
    texts = [
        (doc_id, generate_noise() + shared_line + generate_noise())
        for doc_id in range(300)
    ]
    assert_matches_brute_force(documents(spark, texts), texts, 40, max_anchor_bytes=100)


def test_empty_table(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_rejects_invalid_min_length(spark):
    with pytest.raises(ValueError):
        remove_repeated_substrings(documents(spark, []), min_length=0)


def test_job_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = jobs.read_table(spark, data_dir, "documents").collect()
    expected = []
    for row, (spans, kept_bytes) in zip(
        texts, brute_force_substring_dedup([row.text for row in texts], 400)
    ):
        size = len(row.text.encode())
        expected.append(
            (
                row.doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                sha256(kept_bytes).hexdigest(),
            )
        )
    assert bag(jobs.repeated_substring_removal(spark, data_dir).collect()) == bag(
        expected
    )
    assert any(span_count for *_, span_count, _ in expected)
