from unittest import mock

import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    generate_text,
    rows_match,
    get_shingles,
    find_similar_groups,
    apply_random_edits,
)
from tests.support import collect_rows, settings
from textlens.llm import near_dedup, queries
from textlens.llm.minmax import MinMaxBands, hash_shingles
from textlens.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)


def brute_force_components(rows, width, threshold):
    for group in find_similar_groups(rows, width, threshold):
        min_doc_id = min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )
        yield from (
            (rows[i][0], len(get_shingles(rows[i][1], width)), min_doc_id)
            for i in group
        )


def collect_components(docs, config):
    return collect_rows(
        find_near_duplicates(docs, config), "doc_id", "n_shingles", "component_id"
    )


def test_min_and_max_hashes_give_unbiased_jaccard_estimates():
    text = generate_text(1, 400)
    edited_text = apply_random_edits(text, 1, 30)
    left = get_shingles(text, 3)
    right = get_shingles(edited_text, 3)
    shingle_hashes = hash_shingles(pa.array([text.encode(), edited_text.encode()]), 3)
    left_signature, right_signature = map(
        MinMaxBands(bands=2000).signature, shingle_hashes
    )
    jaccard = len(left & right) / len(left | right)
    assert np.allclose(
        (left_signature == right_signature).mean(axis=0), jaccard, atol=0.025
    )


def test_band_collision_rate_matches_expected_probability():
    bands = MinMaxBands.for_threshold(0.85, 1e-6)
    unions = np.random.default_rng(0).integers(0, 2**64, (500, 200), np.uint64)
    collisions = bands.buckets(list(unions[:, :185])) == bands.buckets(
        list(unions[:, 15:])
    )
    assert abs(collisions.mean() - 0.85**6) < 0.02
    assert collisions.any(axis=1).all()


def test_edge_cases_match_brute_force(awkward, awkward_rows):
    assert rows_match(
        collect_components(awkward, SimilarityConfig(0.85, 3)),
        brute_force_components(awkward_rows, 3, "0.85"),
    )


def test_components_are_unchanged_without_adaptive_coalescing(
    spark, documents, awkward_rows
):
    chain = [generate_text("chain", 200)]
    for step in range(20):
        chain.append(apply_random_edits(chain[-1], step, 4))
    rows = [*awkward_rows, *enumerate(chain, start=10_000)]
    fixed_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "12",
    }
    with settings(spark, fixed_partitions_conf):
        actual = collect_components(documents(rows), SimilarityConfig(0.85, 3))
    assert rows_match(actual, brute_force_components(rows, 3, "0.85"))


def test_similarity_threshold_is_inclusive(documents, large_data_plans):
    words = [f"w{n}" for n in range(40)]
    spans = [(0, 20), (0, 17), (20, 40), (20, 36)]
    rows = [(n, " ".join(words[start:end])) for n, (start, end) in enumerate(spans)]
    rows += [(n, rows[3][1]) for n in range(4, 40)]
    actual = sorted(collect_components(documents(rows), SimilarityConfig(0.85, 1)))
    assert [component for *_, component in actual] == [0, 0, 2] + [3] * 37


def test_tiled_comparison_finds_edges_missed_by_pivots(documents):
    base = generate_text("base", 200)
    passage = generate_text("passage", 150)
    borderline = [apply_random_edits(base, seed, 3 + seed % 2) for seed in range(50)]
    chain = [generate_text("chain", 200)]
    for step in range(20):
        chain.append(apply_random_edits(chain[-1], step, 4))
    overlapping = [f"{passage} {generate_text(seed, 30)}" for seed in range(40)]
    near_duplicates = [
        apply_random_edits(text, 0, 1) for text in (*borderline[::7], *overlapping[::7])
    ]
    rows = list(enumerate([*borderline, *chain, *overlapping, *near_duplicates]))

    with mock.patch.object(
        near_dedup, "_tile_links", wraps=near_dedup._tile_links
    ) as spy:
        actual = collect_components(
            documents(rows), SimilarityConfig(0.85, 3, tile_shingles=3000)
        )
    assert spy.called
    assert rows_match(actual, brute_force_components(rows, 3, "0.85"))


def test_shared_passage_alone_does_not_trigger_pairwise_comparison(documents):
    passage = generate_text("passage", 150)
    rows = [(n, f"{passage} {generate_text(n, 50)}") for n in range(300)]
    with mock.patch.object(near_dedup, "_tile_links", side_effect=AssertionError):
        actual = collect_components(documents(rows), SimilarityConfig(0.85, 3))
    assert all(doc_id == component for doc_id, _, component in actual)


def test_candidate_nodes_are_deduplicated_per_bucket(documents):
    base = generate_text("base", 200)
    rows = [(n, apply_random_edits(base, n, 1 if n < 60 else 8)) for n in range(64)]
    with mock.patch.object(
        near_dedup, "_able_to_link", wraps=near_dedup._able_to_link
    ) as spy:
        actual = collect_components(documents(rows), SimilarityConfig(0.85, 3))
    members_df = spy.call_args.args[0]
    max_rows_per_node = max(
        count for _, count in members_df.groupBy("node").count().collect()
    )
    assert max_rows_per_node <= MinMaxBands.for_threshold(0.85, 1e-6).bands
    assert members_df.count() == members_df.select("node", "bucket").distinct().count()
    assert rows_match(actual, brute_force_components(rows, 3, "0.85"))


def test_cross_label_edges_only_connect_adjacent_size_classes(frame, either_plan):
    large_component = [(node, 1, 7, 10) for node in range(100, 400)]
    singletons = [(2, 2, 7, 11), (3, 3, 7, 11), (4, 4, 7, 13), (5, 5, 8, 10)]
    members_df = frame(
        large_component + singletons,
        "node long, label long, bucket long, size_class long",
    )
    multi_label_df = near_dedup._filter_multi_label_cells(members_df)
    assert rows_match(collect_rows(multi_label_df), large_component + singletons[:2])
    edges = collect_rows(
        near_dedup._build_cross_label_edges(multi_label_df).filter("a != b")
    )
    assert sorted(map(sorted, edges)) == [[1, 2], [2, 3]]


def test_deduplication_keeps_one_row_per_group(awkward, awkward_rows):
    actual = collect_rows(drop_near_duplicates(awkward))
    group_indices = find_similar_groups(awkward_rows, 5, "0.8")
    groups = [[awkward_rows[i] for i in group] for group in group_indices]
    expected = [
        min(group, key=lambda row: (row[0] is None, row[0])) for group in groups
    ]
    assert rows_match(actual, expected)


def test_report_matches_brute_force(spark, small_dir, small_rows):
    expected = [
        (*row, row[0] == row[2])
        for row in brute_force_components(small_rows, 3, "0.85")
    ]
    assert rows_match(collect_rows(queries.near_duplicates(spark, small_dir)), expected)
