"""Tests for token counting and sequence packing against reference tokenization of full texts."""

import json
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from assayer.llm import packing, queries, token_counts
from assayer.llm.tokenizer import DEFAULT_FILE, broadcast_tokenizer
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_sentence
from tests.support import assert_rows_equal, make_df, read_table_rows

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x1c",
    "'",
    "s",
    "ll",
    "re",
    "1",
    "é",
    "<|endoftext|>",
    "<|",
    "<|ENDOFTEXT|>",
    "<|StartOfText|>",
    "</s>",
    "▁",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def ids_of():
    hf_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )
    return lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer(spark):
    return broadcast_tokenizer(spark)()


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "piece_bpe_32k.model"])
def other_file(request):
    return str(Path(os.environ["TOKENIZER_DIR"], request.param))


@pytest.fixture(scope="module")
def other_ids_of(other_file):
    if other_file.endswith(".model"):
        return SentencePieceProcessor(model_file=other_file).encode
    hf_tokenizer = Tokenizer.from_file(other_file)
    return lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def other_tokenizer(spark, other_file):
    return broadcast_tokenizer(spark, other_file)()


@pytest.fixture(scope="module")
def stored(sf_dir, ids_of):
    docs = read_table_rows(sf_dir, "documents")
    return [(doc["doc_id"], doc["text"] or "", ids_of(doc["text"])) for doc in docs]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_pre_token_encoding_matches_full_text_encoding(tokenizer, ids_of, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(ids_of, texts)
    )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_alternative_tokenizers_match_reference_ids(
    other_tokenizer, other_ids_of, texts
):
    ids, offsets = other_tokenizer.encode(pa.array(texts))
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == list(map(other_ids_of, texts))


def test_counting_and_splitting_with_alternative_tokenizers(
    spark, other_file, other_ids_of
):
    rows = [*make_edge_case_rows(), (1, generate_sentence(1, 5000))]
    docs_df = make_documents_df(spark, rows)
    encoded = [(doc_id, other_ids_of(text or "")) for doc_id, text in rows]
    counts_df = token_counts.count_tokens(docs_df, other_file, head_bytes=500)
    assert_rows_equal(
        counts_df.drop("n_bytes"), [(doc_id, len(ids)) for doc_id, ids in encoded]
    )
    pieces = packing.tokenize_and_split(docs_df, 2, 64, other_file).collect()
    expected = (
        piece for doc_id, ids in encoded for piece in expected_pieces(doc_id, ids, 64)
    )
    assert Counter(map(tuple, pieces)) == Counter(expected)


@pytest.mark.parametrize(
    "change",
    [
        {"pre_tokenizer": None},
        {"pre_tokenizer": {"type": "Metaspace", "prepend_scheme": "first"}},
        {"model": {"dropout": 0.1}},
        {"added_tokens": [{"lstrip": True}]},
    ],
)
def test_rejects_tokenizers_without_independent_pre_tokens(spark, tmp_path, change):
    config = json.loads(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE).read_bytes())
    (tmp_path / "changed.json").write_text(json.dumps(config | change))
    with pytest.raises(ValueError, match="independent pre-tokens"):
        broadcast_tokenizer(spark, str(tmp_path / "changed.json"))


@pytest.mark.parametrize("head_bytes", [0, 500])
def test_token_counts_are_independent_of_broadcast_size(spark, ids_of, head_bytes):
    rows = [*make_edge_case_rows(), (1, generate_sentence(1, 20_000))]
    expected = [
        (doc_id, len((text or "").encode()), len(ids_of(text))) for doc_id, text in rows
    ]
    assert_rows_equal(
        token_counts.count_tokens(
            make_documents_df(spark, rows), head_bytes=head_bytes
        ),
        expected,
    )


def test_token_counts_query_matches_reference(spark, sf_dir, stored):
    expected = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for doc_id, text, ids in stored
    ]
    assert_rows_equal(queries.document_token_counts(spark, sf_dir), expected)


def pack_sequentially(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        packed = []
        for length in list(remaining):
            if sum(packed) + length <= capacity:
                packed.append(length)
                remaining.remove(length)
        available_space = capacity - sum(packed[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if packed[-1] < sum(pair) <= available_space
        ]
        if pairs and len(packed) > 1:
            best_pair = max(pairs, key=lambda pair: (sum(pair), pair[1]))
            remaining = sorted([*remaining, packed.pop()], reverse=True)
            for length in best_pair:
                packed.append(length)
                remaining.remove(length)
        yield Counter(packed)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12), max_size=8))
def test_histogram_packing_matches_sequential_packing(histogram):
    patterns = packing.best_two_fit(histogram, 30)
    expected = list(pack_sequentially(Counter(histogram).elements(), 30))
    assert [
        lengths for lengths, repeats in patterns for _ in range(repeats)
    ] == expected


def test_best_two_fit_replaces_smallest_piece_with_pair():
    assert list(packing.best_two_fit({4: 2, 3: 4}, 10))[0][0] == {4: 1, 3: 2}


def test_packing_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(3)
    histogram = {length: rng.randrange(1, 10**9) for length in range(1, 1025)}
    assert len(list(packing.best_two_fit(histogram, 1024))) < 4 * 1024


def expected_pieces(doc_id, ids, capacity):
    ids = [*ids, 2]
    bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
    for piece_idx, (start, end) in enumerate(pairwise(bounds)):
        yield doc_id, piece_idx, start, end - start, np.array(
            ids[start:end], "<u4"
        ).tobytes()


def sequence_sizes(rows):
    sizes = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    return sizes


def test_edge_case_documents_are_packed_and_assembled(spark, ids_of):
    rows = [
        *make_edge_case_rows(),
        *enumerate(" a" * n for n in (62, 63, 64, 127, 128)),
        *[(7, "hot")] * 2500,
    ]
    packed_df = packing.pack(
        packing.tokenize_and_split(make_documents_df(spark, rows), 2, 64), 64
    )
    expected = [
        piece
        for doc_id, text in rows
        for piece in expected_pieces(doc_id, ids_of(text), 64)
    ]
    pieces = packed_df.collect()
    assert Counter(row[:5] for row in pieces) == Counter(expected)
    assert max(sequence_sizes(pieces).values()) <= 64
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in pieces
    )


def test_pack_rejects_piece_exceeding_capacity(spark):
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.pack(make_df(spark, schema, (1, 0, 0, 9, b"")), 8)


def test_empty_table(spark):
    assert token_counts.count_tokens(make_documents_df(spark, [])).count() == 0
    assert queries.packing_plan(make_documents_df(spark, [])).count() == 0


def test_packed_pieces_query_matches_reference_with_low_padding(spark, sf_dir, stored):
    pieces = queries.packed_pieces(spark, sf_dir).collect()
    expected = (
        piece
        for doc_id, _, ids in stored
        for piece in expected_pieces(doc_id, ids, 1024)
    )
    assert sorted(row[:5] for row in pieces) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    sizes = sequence_sizes(pieces).values()
    assert max(sizes) <= 1024 and len(sizes) <= 1.02 * sum(sizes) / 1024 + 1
