"""Near-duplicate document detection using min-max hash LSH and exact Jaccard similarity.

Documents with identical shingle sets are first collapsed into one node. A single LSH bucket may
hold a third of the corpus, so buckets are never self-joined. Instead:

1. Compare each member with its bucket's pivot (lowest node). This connects most near-duplicates.
2. Keep a bucket as unresolved if members of similar size are still in different components.
3. Prune members whose component shares too few shingles with all other components combined.
   This clears buckets of unrelated documents that only share boilerplate.
4. Compare the remaining members exactly, in tiles of bounded size, skipping pairs within the
   largest component. Each tile emits only the edges that merge two components.

No step loses connectivity between similar documents that share a band. Every edge is verified on
the full shingle sets, comparing words rather than hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from textlens.llm.arrays import lengths_to_offsets, row_sums
from textlens.llm.documents import (
    KEY_COLUMN_NAMES,
    attach,
    key_columns,
    select_keyed_texts,
    unique_column_name,
)
from textlens.llm.minmax import MinMaxBands, hash_shingles, shingle_set
from textlens.llm.tasks import (
    iter_blocks,
    to_column_batches,
    map_partitions,
    iter_rows,
    with_computed_columns,
)
from textlens.operators.components import connected_components
from textlens.operators.joins import measured, rename_columns, get_table_size, skew_join
from textlens.operators.partitioning import compact_table
from textlens.scratch import materialize
from textlens.settings import SHUFFLE_PARTITIONS

_EDGES_SCHEMA = "a long, b long"
_SIZE_CLASS_KEY = ("size_class", "bucket")
_CELL_KEY = ("cell", "bucket")

# Minimum number of shingles that a document counts toward a tile's budget.
_MIN_WEIGHT = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``threshold``. ``miss_chance`` is the LSH false negative rate at the threshold; the rate
    drops sharply above it. ``tile_shingles`` only affects how the work is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-6
    tile_shingles: int = 200_000

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_chance < 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"impossible parameters: {self}")

    def is_reached(self, overlap, left_size, right_size):
        """Check the Jaccard threshold using exact integer arithmetic, on scalars or arrays."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator().as_integer_ratio()
        )
        return overlap * denominator >= (left_size + right_size - overlap) * numerator


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ID in the row's connected component.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle width
    forms a single shingle. Texts are never truncated.

    Null, empty and blank texts have no shingles and match nothing. Duplicate rows count as exact
    matches and are all retained. Null IDs sort last, so ``component_id`` is null only if every ID
    in the component is null. The threshold is inclusive. Empty input gives empty output. Existing
    columns are preserved unless an output column has the same name.
    """
    return attach(
        docs,
        _find_components(docs, similarity).select(
            *KEY_COLUMN_NAMES, "n_shingles", "component_id"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component found by ``find_near_duplicates``, preserving the schema.

    The row with the smallest ID is kept, with ties broken by text hash. Rows with no words belong
    to no component and are all retained.
    """
    canonical = compact_table(_find_components(docs, similarity).filter("is_first"))
    flag_col = unique_column_name(docs, "is_repeated")
    rank_col = unique_column_name(docs, "place")
    is_repeated = (col("rows") > 1) & (col("n_shingles") > 0)
    flagged = attach(
        docs, canonical.select(*KEY_COLUMN_NAMES, is_repeated.alias(flag_col))
    )
    deduplicated = flagged.filter(~col(flag_col))
    if not canonical.filter(is_repeated).isEmpty():
        window = Window.partitionBy(*key_columns().values()).orderBy(
            to_json(struct("*"))
        )
        ranked = flagged.filter(col(flag_col)).withColumn(
            rank_col, row_number().over(window)
        )
        deduplicated = deduplicated.union(
            ranked.filter(col(rank_col) == 1).drop(rank_col)
        )
    return deduplicated.drop(flag_col)


def _find_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``rows``, ``n_shingles``, ``component_id`` and ``is_first`` for each document key."""
    texts = select_keyed_texts(docs, col("doc_id").isNull().alias("no_id"))
    signatures = materialize(_compute_signatures(texts, similarity))
    sort_key = struct("no_id", *KEY_COLUMN_NAMES)
    nodes = compact_table(
        signatures.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min(struct("node", *KEY_COLUMN_NAMES, "n_shingles", "buckets")).alias(
                "example"
            ),
            F.min(sort_key).alias("first"),
            count("*").alias("rows"),
        )
        .select("digest", "first", "rows", "example.*")
    )
    labelled = nodes.select("digest", "first", "rows", col("node").alias("label"))
    for labels in _label_nodes(nodes, texts, similarity):
        labelled = _apply_label_mapping(labelled, labels)
    labelled = materialize(labelled)
    components = labelled.groupBy("label").agg(
        F.min("first").alias("first"),
        count("*").alias("nodes"),
        F.sum("rows").alias("size"),
    )
    components = compact_table(components.filter(col("size") > 1).drop("size"))
    members = skew_join(
        labelled.drop("first"), components, ["label"], key_rows="nodes"
    ).drop("label")
    keys = signatures.groupBy(*KEY_COLUMN_NAMES, "no_id", "digest", "n_shingles").agg(
        count("*").alias("rows")
    )
    canonical_by_digest = rename_columns(measured(members), rows="copies")
    canonical_key = coalesce("first", sort_key)
    return skew_join(
        keys, canonical_by_digest, ["digest"], "left", key_rows="copies"
    ).select(
        *KEY_COLUMN_NAMES,
        "rows",
        "n_shingles",
        when(~canonical_key["no_id"], canonical_key["key_id"]).alias("component_id"),
        (canonical_key == sort_key).alias("is_first"),
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace each text with its shingle set's size, digest and LSH buckets, and add a node ID."""
    bands = MinMaxBands.for_threshold(similarity.threshold, similarity.miss_chance)

    def hash_block(block: pa.Array) -> tuple:
        sets = hash_shingles(block, similarity.shingle_words)
        return (
            list(map(len, sets)),
            list(map(xxh3_128_digest, sets)),
            list(bands.buckets(sets)),
        )

    schema = "n_shingles long, digest binary, buckets array<long>"
    # Empty sets never match, so derive their digests from the document key to avoid a hot key.
    digest = when(col("n_shingles") > 0, col("digest")).otherwise(
        unhex(F.hex("key_text"))
    )
    signatures = with_computed_columns(texts, hash_block, schema, col("text")).drop(
        "text"
    )
    return signatures.withColumns(
        {"digest": digest, "node": monotonically_increasing_id()}
    )


def _apply_label_mapping(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Remap ``label`` using the node-to-label mapping in ``labels``, keeping unmatched values."""
    joined = skew_join(
        rows, rename_columns(labels, label="merged", node="label"), ["label"], "left"
    )
    return joined.withColumn("label", coalesce("merged", "label")).drop("merged")


def _label_nodes(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> Iterator[DataFrame]:
    """Yield node-to-label mappings that, applied in order, give each component a single label."""
    members = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    candidate_buckets = compact_table(buckets.filter(col("size") > 1))
    non_pivots = materialize(
        skew_join(members, candidate_buckets, ["bucket"], key_rows="size").filter(
            "node != pivot"
        )
    )
    pairs = compact_table(non_pivots.selectExpr("node AS a", "pivot AS b").distinct())
    degrees = (
        pairs.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )
    candidates = compact_table(
        nodes.select("node", *KEY_COLUMN_NAMES, "rows").join(degrees, "node")
    )
    joined = skew_join(texts, candidates, KEY_COLUMN_NAMES, key_rows="rows").select(
        "node", "count", "text"
    )
    node_texts = compact_table(joined.dropDuplicates(["node"]))

    labels = connected_components(
        _verify_candidate_pairs(pairs, node_texts, similarity)
    )
    yield labels
    non_pivots = _apply_label_mapping(
        non_pivots.withColumn("label", col("node")), labels
    )
    undecided = _filter_multi_label_cells(_with_size_class(non_pivots, similarity))
    if get_table_size(undecided).rows:
        undecided = _filter_multi_label_cells(
            _able_to_link(undecided, node_texts, similarity)
        )
    if get_table_size(undecided).rows:
        yield connected_components(_tile_links(undecided, node_texts, similarity))


def _join_texts(rows: DataFrame, node_texts: DataFrame) -> DataFrame:
    """Join ``text`` onto rows of distinct nodes, repartitioning so narrow input uses all tasks."""
    repartitioned = rows.repartition(SHUFFLE_PARTITIONS.of(rows.sparkSession), "node")
    return repartitioned.join(node_texts.select("node", "text"), "node")


def _verify_candidate_pairs(
    pairs: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        get_shingles = lru_cache(maxsize=4)(
            partial(shingle_set, width=similarity.shingle_words)
        )
        for *text_pair, a, b in iter_rows(batches):
            left, right = map(get_shingles, text_pair)
            if similarity.is_reached(len(left & right), len(left), len(right)):
                yield a, b

    pairs = pairs.repartition(SHUFFLE_PARTITIONS.of(pairs.sparkSession), "a")
    for side in ("a", "b"):
        texts = rename_columns(node_texts, node=side, text=f"text_{side}")
        pairs = skew_join(pairs, texts, [side], key_rows="count")
    text_pairs = pairs.select("text_a", "text_b", "a", "b")
    return map_partitions(
        text_pairs,
        lambda batches: to_column_batches(verify(batches), 10_000),
        _EDGES_SCHEMA,
    )


def _with_size_class(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add a ``size_class`` such that sets that could match are at most one class apart."""
    size_class = floor(log("n_shingles") / (1e-6 - math.log(similarity.threshold)))
    return members.select(
        "node", "label", "n_shingles", "bucket", size_class.alias("size_class")
    )


def _explode_to_cells(rows: DataFrame) -> DataFrame:
    """Explode each row into its two cells. A cell spans two adjacent size classes of a bucket."""
    return rows.withColumn("cell", explode(array("size_class", col("size_class") + 1)))


def _filter_multi_label_cells(members: DataFrame) -> DataFrame:
    """Keep the members of cells that contain more than one label.

    The check runs on per-class aggregates, so member rows are only filtered, never exploded.
    """
    classes = members.groupBy(*_SIZE_CLASS_KEY).agg(
        F.min("label").alias("lowest"),
        F.max("label").alias("highest"),
        count("*").alias("size"),
    )
    cell_window = Window.partitionBy(*_CELL_KEY)
    is_mixed = F.min("lowest").over(cell_window) != F.max("highest").over(cell_window)
    mixed_cells = (
        _explode_to_cells(classes).withColumn("is_mixed", is_mixed).filter("is_mixed")
    )
    candidate_classes = compact_table(
        mixed_cells.select(*_SIZE_CLASS_KEY, "size").distinct()
    )
    return measured(
        skew_join(members, candidate_classes, _SIZE_CLASS_KEY, "semi", key_rows="size")
    )


def _build_cross_label_edges(members: DataFrame) -> DataFrame:
    """Build edges connecting the labels in each cell, one per label rather than per member."""
    labels = compact_table(members.select(*_SIZE_CLASS_KEY, "label").distinct())
    classes = labels.groupBy(*_SIZE_CLASS_KEY).agg(
        F.min("label").alias("lowest"), count("*").alias("size")
    )
    classes = compact_table(classes)
    intra_class = skew_join(labels, classes, _SIZE_CLASS_KEY, key_rows="size").select(
        "label", "lowest"
    )
    inter_class = (
        _explode_to_cells(classes)
        .groupBy(*_CELL_KEY)
        .agg(F.min("lowest"), F.max("lowest"))
        .drop(*_CELL_KEY)
    )
    return intra_class.union(inter_class).toDF("a", "b")


def _able_to_link(
    members: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep members whose component shares enough shingles with others to allow an outside match."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for texts, labels in iter_blocks(batches):
            sets = hash_shingles(texts, similarity.shingle_words)
            sizes = [len(hashes) for hashes in sets]
            yield labels.to_numpy().repeat(sizes), np.concatenate(sets).view(np.int64)

    texts = _join_texts(members.select("node", "label").distinct(), node_texts)
    hashes = map_partitions(
        texts.select("text", "label"), explode_shingles, "label long, hash long"
    )
    label_hashes = hashes.distinct()
    hash_stats = label_hashes.groupBy("hash").agg(
        F.min("label").alias("label"), count("*").alias("labels")
    )
    exclusive = hash_stats.filter(col("labels") == 1).select(
        "label", lit(-1).alias("n")
    )
    overlap = (
        label_hashes.select("label", lit(1).alias("n"))
        .union(exclusive)
        .groupBy("label")
        .sum("n")
    )
    # Allow a tolerance of one shingle for floating-point rounding in the product.
    can_match = col("shared") + 1 >= col("n_shingles") * similarity.threshold
    candidates = skew_join(
        members, compact_table(overlap.toDF("label", "shared")), ["label"]
    ).filter(can_match)
    return candidates.drop("shared")


def _tile_links(
    undecided: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between labels by comparing the unresolved members of each cluster of cells.

    Members outside a cluster's largest component are assigned to its first blocks, and members
    inside it to the rest. A tile is a pair of blocks, at least one of them outside that component.
    """
    clusters = connected_components(_build_cross_label_edges(undecided))
    weight = greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")
    members = undecided.select("node", "label", weight).distinct()
    label_to_cluster = rename_columns(clusters, label="cluster", node="label")
    members = compact_table(skew_join(members, label_to_cluster, ["label"]))
    components = members.groupBy("cluster", "label").agg(
        F.sum("weight").alias("weight"), count("*").alias("size")
    )
    layouts = components.groupBy("cluster").agg(
        max_by("label", "weight").alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / similarity.tile_shingles).alias(
            "outside"
        ),
        ceil(F.max("weight") / similarity.tile_shingles).alias("inside"),
        F.sum("size").alias("size"),
    )
    n_outside = col("outside")
    n_inside = col("inside")
    in_largest = col("label") == col("largest")
    node_hash = xxhash64("node")
    block = when(in_largest, n_outside + pmod(node_hash, n_inside)).otherwise(
        pmod(node_hash, n_outside)
    )
    other_blocks = sequence(
        lit(0), when(in_largest, n_outside).otherwise(n_outside + n_inside) - 1
    )
    members_with_layout = skew_join(
        members, compact_table(layouts), ["cluster"], key_rows="size"
    )
    tiles = (
        _join_texts(members_with_layout, node_texts)
        .select(
            "cluster",
            "label",
            "text",
            block.alias("block"),
            other_blocks.alias("other"),
        )
        .withColumn("other", explode("other"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        edges = np.array(
            list(_find_spanning_edges(tile, similarity)), np.int64
        ).reshape(-1, 2)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    tile_key = "cluster", "low", "high"
    repartitioned = tiles.repartition(
        SHUFFLE_PARTITIONS.of(tiles.sparkSession), *tile_key
    )
    # A tile's spanning edges depend on row order, so materialize them to prevent recomputation.
    return materialize(
        repartitioned.groupBy(*tile_key).applyInArrow(compare_tile, _EDGES_SCHEMA)
    )


def _find_spanning_edges(
    tile: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Compare a tile's low and high blocks, yielding edges and merging labels for each match."""
    vocab: dict[tuple, int] = {}
    sets = []
    for text in tile["text"]:
        shingles = shingle_set(text.as_py(), similarity.shingle_words)
        sets.append(
            np.array([vocab.setdefault(shingle, len(vocab)) for shingle in shingles])
        )
    labels = tile["label"].to_numpy().copy()
    block = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block == tile[side][0].as_py()) for side in ("low", "high")
    )
    if not len(right):
        return
    sizes = np.array([len(sets[row]) for row in right])
    right_shingles = np.concatenate([sets[row] for row in right])
    offsets = lengths_to_offsets(sizes)
    shingle_mask = np.zeros(len(vocab), np.int64)
    for row in left:
        if (labels[right] == labels[row]).all():
            continue
        shingle_mask[sets[row]] = 1
        overlap = row_sums(shingle_mask.take(right_shingles), offsets)
        shingle_mask[sets[row]] = 0
        matches = right[similarity.is_reached(overlap, len(sets[row]), sizes)]
        labels_to_merge = np.setdiff1d(labels[matches], labels[row])
        yield from ((labels[row], other) for other in labels_to_merge)
        labels[np.isin(labels, labels_to_merge)] = labels[row]
