"""Tests for near-deduplication against exact all-pairs Jaccard similarity."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from assayer.llm import near_dedup, queries
from assayer.llm.batches import hash_words
from assayer.llm.components import connected_components
from assayer.llm.minhash import MinHash
from tests.llm.corpora import (
    make_documents_df,
    split_lowercase_words,
    make_edge_case_rows,
    generate_words,
    generate_sentence,
)
from tests.support import assert_rows_equal, make_df, read_table_rows


def exact_components(rows):
    shingle_sets = []
    inverted_index = defaultdict(list)
    components = []
    for idx, (_, text) in enumerate(rows):
        words = split_lowercase_words(text)
        shingles = {
            tuple(words[pos : pos + 5])
            for pos in range(max(len(words) - 4, bool(words)))
        }
        shingle_sets.append(shingles)
        components.append({idx})
        for other_idx, overlap in Counter(
            n for shingle in shingles for n in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 75 * (
                len(shingles) + len(shingle_sets[other_idx]) - overlap
            ):
                merged = components[idx] | components[other_idx]
                for member in merged:
                    components[member] = merged
        for shingle in shingles:
            inverted_index[shingle].append(idx)
    for (doc_id, _), shingles, component in zip(rows, shingle_sets, components):
        min_doc_id = min(
            (rows[n][0] for n in component if rows[n][0] is not None), default=None
        )
        yield doc_id, len(shingles), min_doc_id, min_doc_id == doc_id


def test_large_cluster_near_threshold_across_multiple_tiles(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr(near_dedup, "CHUNK_NODES", 25)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 15_000)
    rng = random.Random(4)
    base_words = generate_words(0, 150)
    chain_words = generate_words(1, 400)
    texts = []
    for variant in range(150):
        edit_positions = rng.sample(range(150), rng.randrange(2, 7))
        texts.append(
            " ".join(
                f"edit{variant}" if pos in edit_positions else word
                for pos, word in enumerate(base_words)
            )
        )
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [generate_sentence(2, n) for n in (104, 79)] + [
        generate_sentence(3, n) for n in (104, 78)
    ]
    texts += [
        "A b",
        "a\tB ",
        "É b",
        "é b",
        *[generate_sentence(4, 30)] * 100,
        generate_sentence(5, 30_000),
        generate_sentence(5, 29_000),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (2000, ""),
        (None, generate_sentence(4, 30)),
    ]
    assert_rows_equal(
        near_dedup.assign_components(make_documents_df(spark, rows)),
        exact_components(rows),
    )


def test_templated_pages_are_pruned_before_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CHUNK_NODES", 10)
    original_prune = near_dedup._thin_out
    row_counts = []

    def prune_spy(members_df, *args):
        candidates_df = original_prune(members_df, *args)
        row_counts.extend([members_df.count(), candidates_df.count()])
        return candidates_df

    monkeypatch.setattr(near_dedup, "_thin_out", prune_spy)
    # Two pages with 96 shared shingles and 10 and 22 unique ones have a similarity of exactly 0.75.
    suffix_lengths = [10, 22, 23, *(24 + n % 40 for n in range(300))]
    texts = [
        " ".join(
            [
                generate_sentence("template", 100),
                *(f"own{n}x{pos}" for pos in range(length)),
            ]
        )
        for n, length in enumerate(suffix_lengths)
    ]
    texts += [f"{text} edited" for text in texts[10:40]]
    rows = list(enumerate(reversed(texts)))
    expected = list(exact_components(rows))
    assert [is_kept for *_, is_kept in expected[-3:]] == [True, True, False]
    assert_rows_equal(
        near_dedup.assign_components(make_documents_df(spark, rows)), expected
    )
    input_count, candidate_count = row_counts
    assert candidate_count < input_count / 20


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    minhash, rng = MinHash(), np.random.default_rng(0)

    def compute_pass_rate(overlap):
        unions = rng.integers(0, 1 << 63, (500, 200)).astype(np.uint64)
        signature_bytes = b"".join(
            minhash.signature(union[:size])
            for union in unions
            for size in (200, overlap)
        )
        signatures = np.frombuffer(signature_bytes, "<u2").reshape(1000, -1)
        return len(minhash.survivors(signatures, np.arange(1000).reshape(-1, 2))) / 500

    assert compute_pass_rate(150) == 1
    assert compute_pass_rate(90) == 0
    assert minhash.band_miss_probability < 2e-6


def test_word_hashes_depend_on_every_byte():
    words = {
        "a" * prefix_len + middle + "a" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
        for middle in "ab\0"
    }
    hashes, _ = hash_words(pa.array([" ".join(words), " ".join(words).upper()]))
    assert len(set(hashes)) == len(words)


def test_connected_components_on_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(5).sample(range(30), 30)
    edges = [*zip(chain, chain[1:]), *((200, leaf) for leaf in range(100, 200)), (7, 7)]
    expected = [(node, 0) for node in range(1, 30)] + [
        (node, 100) for node in range(101, 201)
    ]
    assert_rows_equal(
        connected_components(make_df(spark, "a bigint, b bigint", *edges)), expected
    )


def test_near_duplicate_groups_query_matches_reference(spark, sf_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(sf_dir, "documents")
    ]
    assert_rows_equal(
        queries.near_duplicate_groups(spark, sf_dir), exact_components(rows)
    )
