import math
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.llm.linking import cluster_items
from logloom.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicates,
    weighted_minhash,
)
from logloom.llm.queries import near_duplicate_groups
from logloom.session import Scratch
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    find_connected_components,
    generate_text,
    replace_random_words,
    read_table_rows,
    tokenize_words,
)


def brute_force_duplicate_groups(rows):
    """Return ``(doc_id, class_id, group_size)`` per row by comparing all pairs of texts that share a shingle."""
    shingles = {}
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for text in {text or "" for _, text in rows}:
        words = tokenize_words(text)
        shingles[text] = [
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        ]
        shingle_counts[text] = Counter(shingles[text])
        for shingle in shingle_counts[text]:
            inverted_index[shingle].append(text)

    def compute_tfidf_weights(text):
        doc_freqs = [len(inverted_index[shingle]) for shingle in shingles[text]]
        min_passage_freqs = {}
        passage_freqs = [
            max(doc_freqs[start : start + 20])
            for start in range(max(len(doc_freqs) - 19, bool(doc_freqs)))
        ]
        for position, shingle in enumerate(shingles[text]):
            min_passage_freqs[shingle] = min(
                min_passage_freqs.get(shingle, math.inf),
                *passage_freqs[max(position - 19, 0) : position + 1],
            )
        return {
            shingle: (1 + math.log(count))
            * (
                1
                + math.log((1 + len(shingle_counts)) / (1 + min_passage_freqs[shingle]))
            )
            for shingle, count in shingle_counts[text].items()
        }

    weights = {text: compute_tfidf_weights(text) for text in shingle_counts}
    total_weights = {
        text: sum(text_weights.values()) for text, text_weights in weights.items()
    }

    def is_similar(a, b):
        intersection = sum(
            min(weights[a][shingle], weights[b][shingle])
            for shingle in weights[a].keys() & weights[b].keys()
        )
        return (
            intersection / (total_weights[a] + total_weights[b] - intersection) >= 0.8
        )

    candidate_pairs = {
        pair
        for texts in set(map(tuple, inverted_index.values()))
        for pair in combinations(texts, 2)
    }
    groups = find_connected_components(
        shingle_counts, (pair for pair in candidate_pairs if is_similar(*pair))
    )
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    group_members = [
        [
            doc_id
            for member_text in groups[text or ""]
            for doc_id in ids_by_text[member_text]
        ]
        for _, text in rows
    ]
    return [
        (doc_id, min(set(member_ids) - {None}, default=None), len(member_ids))
        for (doc_id, _), member_ids in zip(rows, group_members)
    ]


@pytest.mark.parametrize("scale", [1.0, 1.25, 3.0])
def test_minhash_collision_rate_approximates_weighted_jaccard(scale):
    rng = np.random.default_rng(1)
    features = rng.integers(-(2**63), 2**63, 700)
    weights_a = rng.uniform(0.1, 20, 700)
    weights_b = np.where(np.arange(700) % 2, weights_a * scale, weights_a)
    collision_rate = np.mean(
        weighted_minhash(features, weights_a, 4000)
        == weighted_minhash(features[50:], weights_b[50:], 4000)
    )
    assert collision_rate == pytest.approx(
        weights_a[50:].sum() / (weights_a[:50].sum() + weights_b[50:].sum()), abs=0.025
    )


@pytest.mark.parametrize(
    "plan",
    [{}, {"block_items": 6, "common_texts": 16}],
    ids=["roomy", "everything is hot"],
)
def test_duplicate_groups_match_brute_force(spark, many_partitions, monkeypatch, plan):
    if plan:
        monkeypatch.setattr("logloom.llm.shingle_weights._PARTS_IN_ONE_PASS", 1)
    base_text = generate_text(1, 200)
    boilerplate = generate_text(2, 400)
    long_text = generate_text(3, 60_000)
    edit_chain = [generate_text(4, 300)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 3))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:6],
        "Two words",
        "two, WORDS!",
        *edit_chain,
        long_text,
        replace_random_words(long_text, 1, 100),
    ]
    texts += [replace_random_words(base_text, seed, seed % 5) for seed in range(150)]
    texts += [f"{boilerplate} {generate_text(seed, 30)}" for seed in range(10, 70)]
    rows = [
        *enumerate(texts),
        (None, base_text),
        (None, "nameless"),
        (30, texts[30]),
        (30, "same id"),
    ]
    expected = brute_force_duplicate_groups(rows)
    assert expected[len(texts) - 1][2] == 1 and max(size for *_, size in expected) > 50
    actual_df = near_duplicates(create_documents_df(spark, rows), **plan)
    assert_same_rows(actual_df.select("doc_id", "class_id", "group_size"), expected)


def test_small_edits_are_near_duplicates_regardless_of_group_size(spark):
    group_specs = [(generate_text(1, 300), 1), (generate_text(2, 300), 400)]
    texts = [
        replace_random_words(text, seed, 5 if seed else 0)
        for text, num_copies in group_specs
        for seed in range(num_copies + 1)
    ]
    actual_df = near_duplicates(create_documents_df(spark, enumerate(texts))).select(
        "doc_id", "class_id"
    )
    assert_same_rows(
        actual_df, [(doc_id, 0 if doc_id < 2 else 2) for doc_id in range(len(texts))]
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = generate_text(1, 300)
    other_text = generate_text(2, 300)
    rows = [
        (5, replace_random_words(text, 1, 1)),
        (3, text),
        (3, text),
        (None, text),
        (5, other_text),
        (7, None),
        (8, ""),
    ]
    assert_same_rows(
        drop_near_duplicates(create_documents_df(spark, rows)),
        create_documents_df(spark, [(3, text), (5, other_text), (7, None)]),
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "alone in the corpus")]])
def test_empty_and_single_document_corpora_are_unchanged(spark, rows):
    assert_same_rows(
        drop_near_duplicates(create_documents_df(spark, rows)),
        create_documents_df(spark, rows),
    )


def test_sample_corpus_groups_match_brute_force(spark, medium_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(medium_data, "documents")
    ]
    expected = [(*row, row[0] == row[1]) for row in brute_force_duplicate_groups(rows)]
    assert_same_rows(near_duplicate_groups(spark, medium_data), expected)


class NumericSimilarity:
    """Similarity stub that matches numbers differing by at most 2 and counts the items sent to tiles."""

    def __init__(self, payloads, item_counter):
        self.values = np.array([int(payload) for payload in payloads])
        item_counter.add(len(payloads))

    def similar(self, item, candidates, groups):
        return candidates[abs(self.values[candidates] - self.values[item]) <= 2]


def linked(spark, items, block_items):
    item_counter = spark.sparkContext.accumulator(0)
    groups = defaultdict(set)
    rows = [
        (node, buckets, str(value).encode())
        for node, (buckets, value) in enumerate(items)
    ]
    items_df = spark.createDataFrame(
        rows, "node bigint, buckets array<bigint>, payload binary"
    )
    with Scratch(spark) as scratch:
        for row in cluster_items(
            items_df,
            lambda payloads: NumericSimilarity(payloads, item_counter),
            scratch,
            block_items,
        ).collect():
            groups[row.component].add(row.node)
    return set(map(frozenset, groups.values())), item_counter.value


def test_tiling_preserves_connected_components(spark, many_partitions):
    rng = Random(5)
    items = [
        (list({rng.randrange(4), rng.randrange(40)}), int(rng.paretovariate(0.3)))
        for _ in range(400)
    ]
    items = [
        (buckets, min(value, 10**6 + index))
        for index, (buckets, value) in enumerate(items)
    ]
    edges = [
        (a, b)
        for (a, (buckets_a, value_a)), (b, (buckets_b, value_b)) in combinations(
            enumerate(items), 2
        )
        if set(buckets_a) & set(buckets_b) and abs(value_a - value_b) <= 2
    ]
    expected = {
        frozenset(group)
        for group in find_connected_components(range(400), edges).values()
        if len(group) > 1
    }
    assert linked(spark, items, block_items=8)[0] == expected


def test_clustering_large_duplicate_group_takes_linear_work(spark):
    groups, items_processed = linked(
        spark, [([1, 2, 3], 7)] * 5000 + [([1], 100)], block_items=16
    )
    assert groups == {frozenset(range(5000))} and items_processed < 3 * 5000


def test_hash_collisions_do_not_merge_unrelated_texts(spark, monkeypatch):
    monkeypatch.setattr(
        "logloom.llm.near_duplicates._text_key", lambda text: F.xxhash64(text) % 2
    )
    originals = [generate_text(seed, 300) for seed in range(8)]
    corpus_df = create_documents_df(
        spark,
        enumerate(
            [
                *originals,
                originals[0],
                replace_random_words(originals[1], 1, 1),
                None,
                "?!",
            ]
        ),
    )
    expected = [(doc_id, {8: 0, 9: 1}.get(doc_id, doc_id)) for doc_id in range(12)]
    assert_same_rows(near_duplicates(corpus_df).select("doc_id", "class_id"), expected)
    assert_same_rows(
        drop_near_duplicates(corpus_df), corpus_df.filter("doc_id NOT IN (8, 9)")
    )
