"""Compare iterative queries that have no SQL equivalent with pure-Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
import regex

from tests.support import (
    assert_same_rows,
    reference_npmi_scores,
    reference_sentence_tokens,
    collect_rows,
    fetch_sql_rows,
)
from textlens.operators.entities import entity_cooccurrence
from textlens.operators.families import word_families
from textlens.operators.phrases import grow_phrases
from textlens.operators.similarity import (
    candidate_pairs,
    similar_words,
    build_normalized_profiles,
)
from textlens.queries import entities, phrases, sql

PAIRS_SCHEMA = "corpus string, decade int, w1 string, w2 string, npmi double"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    if request.param == "awkward_dir":
        request.getfixturevalue("large_data_plans")
    return request.getfixturevalue(request.param)


def load_strong_pairs(data_dir):
    return fetch_sql_rows(
        data_dir, f"SELECT corpus, decade, w1, w2, npmi FROM ({sql.STRONG_PAIRS})"
    )


def load_review_sentences(data_dir):
    texts = fetch_sql_rows(data_dir, "SELECT review_text FROM review_tasks")
    return reference_sentence_tokens(text for (text,) in texts)


def english_stop_words(data_dir):
    return {word for (word,) in fetch_sql_rows(data_dir, sql.ENGLISH_STOP_WORDS)}


def network(weighted_edges):
    adjacency = defaultdict(Counter)
    for src, dst, weight in weighted_edges:
        if src != dst:
            adjacency[src][dst] += weight
            adjacency[dst][src] += weight
    return adjacency


def reference_families(pairs):
    adjacency = network(((c, d, a), (c, d, b), 1) for c, d, a, b, _ in pairs)
    rows, visited = [], set()
    for start in sorted(adjacency):
        if start not in visited:
            component = frontier = {start}
            while (
                frontier := {
                    neighbor for node in frontier for neighbor in adjacency[node]
                }
                - component
            ):
                component = component | frontier
            visited |= component
            rows += [(*node, start[2], len(component)) for node in component]
    return rows


def reference_polarities(adjacency, weights, iterations=5):
    seeds = {
        word: (w > 0) - (w < 0) for word, w in weights.items() if word in adjacency
    }
    polarities, hops = {
        word: seeds.get(word, 0.0) for word in adjacency
    }, dict.fromkeys(seeds, 0)
    for step in range(1, iterations + 1):
        hops = {
            word: step for word in adjacency if hops.keys() & adjacency[word].keys()
        } | hops
        polarities = {
            word: sum(polarities[n] * w for n, w in neighbors.items())
            / neighbors.total()
            for word, neighbors in adjacency.items()
        } | seeds
    return [
        (word, distance, polarities[word])
        for word, distance in hops.items()
        if distance
    ]


def reference_phrases(sentences, stop_words, min_count=5, min_npmi=0.7):
    for _ in range(3):
        pairs = (pair for tokens in sentences for pair in pairwise(tokens))
        counts = Counter(filter(stop_words.isdisjoint, pairs))
        scores = reference_npmi_scores(counts)
        merge_pairs = {
            p
            for p, score in scores.items()
            if score >= min_npmi and counts[p] >= min_count
        }
        for tokens in sentences:
            i = 0
            while i < len(tokens):
                if tuple(tokens[i : i + 2]) in merge_pairs:
                    tokens[i : i + 2] = [" ".join(tokens[i : i + 2])]
                i += 1
    phrase_counts = Counter(
        token for tokens in sentences for token in tokens if " " in token
    )
    return [
        (phrase, len(phrase.split()), count) for phrase, count in phrase_counts.items()
    ]


def test_word_families_on_chain_and_star_graphs(frame, either_plan):
    chain_nodes = [f"w{number}" for number in random.Random(3).sample(range(1000), 80)]
    star_edges = [("hub", f"s{number}") for number in range(60)]
    edges = [*pairwise(chain_nodes), *star_edges, ("a", "b"), ("b", "a"), ("x", "x")]
    pairs = [("eng", 1990, *edge, 0.6) for edge in edges] + [
        ("eng", 2000, "a", "hub", 0.6)
    ]
    assert_same_rows(
        collect_rows(word_families(frame(pairs, PAIRS_SCHEMA))),
        reference_families(pairs),
    )


def test_lexicon_expansion(spark, data_dir):
    stop_words = english_stop_words(data_dir)
    adjacency = network(
        (left, right, 1)
        for tokens in load_review_sentences(data_dir)
        for left, middle, right in zip(tokens, tokens[1:], tokens[2:])
        if middle == "and" and stop_words.isdisjoint((left, right))
    )
    expected = reference_polarities(
        adjacency, dict(fetch_sql_rows(data_dir, "FROM sentiment_lexicon"))
    )
    assert expected
    assert_same_rows(collect_rows(phrases.lexicon_expansion(spark, data_dir)), expected)


def test_review_phrase_growth(spark, data_dir):
    expected = reference_phrases(
        load_review_sentences(data_dir), english_stop_words(data_dir)
    )
    assert max(length for _, length, _ in expected) > 2
    assert_same_rows(
        collect_rows(phrases.review_phrase_growth(spark, data_dir)), expected
    )


def test_grow_phrases_handles_overlapping_pairs_and_stop_phrases(frame):
    rng = random.Random(4)
    texts = [
        " ".join(rng.choices(["a", "a", "b", "c", "the", "d."], k=25))
        for _ in range(30)
    ]
    stop_words = {"the", "a b"}
    tasks_df = frame(enumerate(texts), "task_id int, review_text string")
    result_df = grow_phrases(
        tasks_df, frame(zip(stop_words), "word string"), min_count=2, min_npmi=-0.02
    )
    assert_same_rows(
        collect_rows(result_df),
        reference_phrases(reference_sentence_tokens(texts), stop_words, 2, -0.02),
    )


def test_entity_names(spark, data_dir):
    gazetteer_sql = (
        "FROM gazetteer WHERE entity_type IN ('PERSON', 'ORGANIZATION', 'LOCATION')"
    )
    entity_types = dict(fetch_sql_rows(data_dir, gazetteer_sql))
    task_ids_by_mention = defaultdict(list)
    for task_id, text in fetch_sql_rows(
        data_dir, "SELECT task_id, review_text FROM review_tasks"
    ):
        mentions, end = [], 0
        for token in regex.finditer(r"[\p{L}\p{M}]+", text or ""):
            if token[0] in entity_types:
                adjacent = mentions and text[end : token.start()] == " "
                extends_mention = (
                    adjacent and entity_types[mentions[-1][0]] == entity_types[token[0]]
                )
                mentions.append(
                    (*mentions.pop(), token[0]) if extends_mention else (token[0],)
                )
                end = token.end()
        for mention in mentions:
            task_ids_by_mention[mention].append(task_id)
    expected = [
        (
            " ".join(mention),
            entity_types[mention[0]],
            len(mention),
            len(task_ids),
            len(set(task_ids)),
        )
        for mention, task_ids in task_ids_by_mention.items()
    ]
    assert_same_rows(collect_rows(entities.entity_names(spark, data_dir)), expected)


def test_cooccurrence_counts_pairs_across_tiles_in_long_reviews(frame):
    names = [
        "".join(letters) for letters in combinations("ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2)
    ]
    texts = [
        " ".join(names),
        " ".join(names[::-1]),
        " ".join(names[::50]),
        "Nobody.",
        None,
    ]
    tasks_df = frame(enumerate(texts), "task_id int, review_text string")
    gazetteer_df = frame(
        [(name, "PERSON") for name in names], "word string, entity_type string"
    )
    actual = collect_rows(
        entity_cooccurrence(tasks_df, gazetteer_df), "word_a", "word_b", "together"
    )
    third_review_pairs = set(combinations(names[::50], 2))
    assert sorted(actual) == [
        (*pair, 2 + (pair in third_review_pairs)) for pair in combinations(names, 2)
    ]


@pytest.mark.parametrize("min_cosine", [0.3, 0.8])
def test_similar_words_with_frequent_collocates(frame, large_data_plans, min_cosine):
    rng = random.Random(5)
    profiles = {
        f"w{number:02}": {
            f"p{int(rng.paretovariate(0.5))}": rng.random() for _ in range(6)
        }
        for number in range(70)
    }
    assert_similar_words_recall(frame, profiles, min_cosine)


def test_similar_words_with_varying_profile_sizes(frame):
    rng = random.Random(8)
    sizes = [3, 5, 16, 50, 150, 600] * 30
    profiles = {
        f"w{number:03}": {
            f"p{p}": rng.uniform(0.1, 1) for p in rng.sample(range(2 * size), size)
        }
        for number, size in enumerate(sizes)
    }
    assert_similar_words_recall(frame, profiles, 0.3)


def test_candidate_generation_prunes_most_pairs_with_shared_collocates(frame):
    rng = random.Random(9)
    collocate_sets = [set(rng.sample(range(1000), 16)) for _ in range(2000)]
    rows = [
        ("eng", 1990, f"w{n}", f"p{p}", 0.5)
        for n, collocates in enumerate(collocate_sets)
        for p in collocates
    ]
    overlap_count = sum(not a.isdisjoint(b) for a, b in combinations(collocate_sets, 2))
    assert (
        candidate_pairs(
            build_normalized_profiles(frame(rows, PAIRS_SCHEMA), 3), 0.3
        ).count()
        < overlap_count / 15
    )


def assert_similar_words_recall(frame, profiles, min_cosine):
    rows = [
        ("eng", 1990, word, *entry)
        for word in profiles
        for entry in profiles[word].items()
    ]
    expected = []
    for (word_a, a), (word_b, b) in combinations(profiles.items(), 2):
        shared = a.keys() & b.keys()
        norm_product = math.hypot(*a.values()) * math.hypot(*b.values())
        cosine = sum(a[collocate] * b[collocate] for collocate in shared) / norm_product
        if cosine >= min_cosine and min(len(a), len(b)) >= 3:
            expected.append(("eng", word_a, word_b, len(shared), cosine))
    assert_high_recall(
        collect_rows(similar_words(frame(rows, PAIRS_SCHEMA), min_cosine)), expected
    )


def assert_high_recall(actual, expected):
    """Assert at least 95% recall, with correct values and no false positives."""
    actual_keys = {row[:3] for row in actual}
    assert_same_rows(actual, [row for row in expected if row[:3] in actual_keys])
    assert len(actual) >= 0.95 * len(expected) > 0


def test_similarity_threshold_is_inclusive(frame):
    collocates = {"a": "hot a1 a2 a3", "b": "hot b1 b2 b3", "twin": "hot a1 a2 a3"}
    rows = [
        ("eng", 1990, word, p, 0.5)
        for word in collocates
        for p in collocates[word].split()
    ]
    exact_matches = [("eng", "a", "twin", 4, 1.0)]
    boundary_matches = [("eng", "a", "b", 1, 0.25), ("eng", "b", "twin", 1, 0.25)]
    assert_same_rows(
        collect_rows(similar_words(frame(rows, PAIRS_SCHEMA), 0.25)),
        exact_matches + boundary_matches,
    )
    assert_same_rows(
        collect_rows(similar_words(frame(rows, PAIRS_SCHEMA), 1.0)), exact_matches
    )
