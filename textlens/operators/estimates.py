"""Low-cost cardinality, quantile and frequency estimates using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    pmod,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from textlens.operators.counting import DECADE_KEYS, BIGRAM_KEYS
from textlens.operators.joins import measured, skew_join

# A theta sketch of 2^14 hashes is exact up to that many distinct values, with a 0.8% standard error
# above that. Unlike Spark's HLL sketch, its estimate does not depend on row order.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000

# Hash buckets per potentially frequent bigram; more buckets mean fewer false-positive candidates.
_BUCKETS_PER_FREQUENT_PAIR = 20


def vocabulary_sizes(ngrams: DataFrame) -> DataFrame:
    """Estimate distinct bigram and word counts per decade and per corpus (null ``decade``)."""
    sketches = ngrams.groupBy(*DECADE_KEYS).agg(
        count("*").alias("records"),
        _theta_sketch(xxhash64(*BIGRAM_KEYS)).alias("pairs"),
        theta_union(
            *(_theta_sketch(xxhash64(word)) for word in BIGRAM_KEYS), _SKETCH_BITS
        ).alias("words"),
    )
    return sketches.groupingSets([list(DECADE_KEYS), ["corpus"]], *DECADE_KEYS).agg(
        F.sum("records").alias("records"),
        theta_sketch_estimate(theta_union_agg("pairs", _SKETCH_BITS)).alias(
            "distinct_pairs"
        ),
        theta_sketch_estimate(theta_union_agg("words", _SKETCH_BITS)).alias(
            "distinct_words"
        ),
    )


def score_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate NPMI percentiles per decade without a full sort."""
    fractions = [percentile / 100 for percentile in percentiles]
    summary = scored.groupBy(*DECADE_KEYS).agg(
        count("*").alias("scored_pairs"),
        percentile_approx("npmi", fractions, _QUANTILE_ACCURACY).alias("scores"),
    )
    percentile_scores = arrays_zip(
        lit(list(percentiles)).alias("pct"), col("scores").alias("npmi")
    )
    exploded = summary.select(*DECADE_KEYS, "scored_pairs", inline(percentile_scores))
    return exploded.select(*DECADE_KEYS, "pct", "scored_pairs", "npmi")


def frequent_bigrams(ngrams: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return bigrams that account for at least ``min_share`` of their decade's occurrences.

    The first pass aggregates by hash bucket. A frequent bigram always falls in a frequent bucket,
    and there are at most ``1 / min_share`` such buckets. The second pass counts only the bigrams in
    those buckets, so there are no false negatives and each ``estimate`` is exact.
    """

    def is_frequent(count_col: str) -> Column:
        return try_divide(col(count_col), col("n")) >= min_share

    num_buckets = round(_BUCKETS_PER_FREQUENT_PAIR / min_share)
    bucketed = ngrams.withColumn("bucket", pmod(F.hash(*BIGRAM_KEYS), lit(num_buckets)))
    frequent_buckets = (
        bucketed.groupBy(*DECADE_KEYS, "bucket")
        .agg(F.sum("occurrences").alias("load"), count("*").alias("records"))
        .withColumn("n", F.sum("load").over(Window.partitionBy(*DECADE_KEYS)))
        .filter(is_frequent("load"))
    )
    return (
        skew_join(
            bucketed,
            measured(frequent_buckets),
            [*DECADE_KEYS, "bucket"],
            key_rows="records",
        )
        .groupBy(*DECADE_KEYS, *BIGRAM_KEYS)
        .agg(F.sum("occurrences").alias("estimate"), F.max("n").alias("n"))
        .filter(is_frequent("estimate"))
    )


def entity_reach(mentions: DataFrame) -> DataFrame:
    """Count mentions and estimate the number of distinct links and files per entity."""
    link_hash = when(col("link") != "", xxhash64("link"))
    return mentions.groupBy("entity_type", "word").agg(
        count("*").alias("mentions"),
        theta_sketch_estimate(_theta_sketch(link_hash)).alias("distinct_links"),
        theta_sketch_estimate(_theta_sketch(col("file_id"))).alias("distinct_files"),
    )


def _theta_sketch(value: Column) -> Column:
    return theta_sketch_agg(value, _SKETCH_BITS)
