"""Approximate cosine similarity join of words, based on their collocates (partners).

Comparing all words that share a partner is quadratic, and most such words share nothing else.
Candidate pairs are therefore generated by joining on signatures, then verified exactly. A partner's
contribution is the product of its normalized weights in two words; the cosine is the sum of these.

- A single partner is a shared signature if its contribution alone nearly reaches the threshold.
- A pair of partners is sampled as a signature with probability proportional to the product of their
  contributions. A match has several such signatures in expectation, regardless of profile sizes.

For prefix filtering, partners are sorted by ascending frequency, and a word's ``reach`` at a partner
is the L2 norm of its normalized profile's suffix from there (Bayardo, Ma and Srikant, 2007).
Candidates are pruned where the product of their suffix norms is well below the threshold, so frequent
partners generate few candidates. Sampling is hash-based, so results are deterministic. No word or
partner is excluded from the exact comparison.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from textlens.operators.joins import HotKeys, measured, skew_join
from textlens.scratch import materialize
from textlens.settings import ROWS_PER_KEY

_WORD_KEYS = ["corpus", "word"]
_PARTNER_KEYS = ["corpus", "partner"]

# For a match exactly at the threshold: the expected number of two-partner signatures, and the
# number of shared entries left after long profiles are downsampled for signature generation.
_SIGNATURES_PER_MATCH, _ENTRIES_PER_MATCH = 5, 36

# Minimum single-partner contribution and suffix norm product, as fractions of the threshold.
_LONE_SHARE, _REACH_SHARE = 0.9, 2 / 3

# Postings are joined by band, which prunes most pairs with low products before the join.
_BANDS_PER_DOUBLING = 3


def similar_words(
    scored: DataFrame, min_cosine: float = 0.3, min_partners: int = 3
) -> DataFrame:
    """Return word pairs whose profiles have a cosine similarity of at least ``min_cosine``.

    A few matches may be missed, but there are no false positives. A word's profile maps each word
    that follows it to their maximum positive NPMI across decades.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(f"min_cosine must be above 0 and at most 1, not {min_cosine}")
    profiles = build_normalized_profiles(scored, min_partners)
    candidates = materialize(candidate_pairs(profiles, min_cosine))

    # Look up each entry of the shorter profile in the longer one, which is never collected. Both
    # joins estimate skew from a word's load: the total number of entries across its candidates.
    entries = profiles.select(*_WORD_KEYS, "partner", "weight")
    other_entries = entries.withColumnsRenamed(
        {"word": "other", "weight": "other_weight"}
    )
    hot_words, hot_others = (
        HotKeys(
            candidates.groupBy(*keys).agg(F.sum("size").alias("load")), keys, "load"
        )
        for keys in (_WORD_KEYS, ["corpus", "other"])
    )
    probes = hot_words.scatter(candidates).join(
        hot_words.replicate(entries), hot_words.join_keys
    )
    return (
        hot_others.scatter(probes.select(*entries.columns, "other"))
        .join(hot_others.replicate(other_entries), ["partner", *hot_others.join_keys])
        .groupBy(
            "corpus",
            least("word", "other").alias("word_a"),
            greatest("word", "other").alias("word_b"),
        )
        .agg(
            count("*").alias("shared"),
            least(F.sum(col("weight") * col("other_weight")), lit(1.0)).alias("cosine"),
        )
        .filter(col("cosine") >= min_cosine)
    )


def build_normalized_profiles(scored: DataFrame, min_partners: int) -> DataFrame:
    """Return L2-normalized profile entries with profile ``size`` and partner frequency (``words``).

    A partner that follows only one word counts towards the norm, but is dropped as it cannot match.
    """
    entries = materialize(
        scored.filter(col("npmi") > 0)
        .groupBy("corpus", col("w1").alias("word"), col("w2").alias("partner"))
        .agg(F.max("npmi").alias("weight"))
    )
    words = entries.groupBy(*_WORD_KEYS).agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length"),
        count("*").alias("size"),
        count("*").alias("count"),
    )
    partners = entries.groupBy(*_PARTNER_KEYS).count().filter(col("count") > 1)
    partners = partners.withColumn("words", col("count"))
    for stats, keys in (
        (words.filter(col("size") >= min_partners), _WORD_KEYS),
        (partners, _PARTNER_KEYS),
    ):
        entries = skew_join(entries, measured(stats), keys, key_rows="count")
    normalized_weight = col("weight") / col("length")
    return materialize(entries.withColumn("weight", normalized_weight).drop("length"))


def _draw(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in (0, 1]."""
    return (shiftrightunsigned(hash_value, 11) + 1) / float(1 << 53)


def _postings(profiles: DataFrame, min_cosine: float) -> DataFrame:
    """Build each word's signature postings. Two postings match if their strength product is >= 1."""
    partner_id = xxhash64(*_PARTNER_KEYS)
    weight = col("weight")
    # The squared weights sum to 1, which bounds the sample size for any profile.
    is_sampled = weight**2 * _ENTRIES_PER_MATCH / min_cosine**2 >= _draw(partner_id)
    entry = struct("words", partner_id.alias("id"), "weight")
    sampled_profiles = profiles.groupBy(*_WORD_KEYS, "size").agg(
        F.sum(weight**2).alias("mass"),
        sort_array(collect_list(when(is_sampled, entry))).alias("entries"),
    )
    prefix = F.slice("entries", 1, col("at"))
    suffix_norm_sq = aggregate(
        prefix, col("mass"), lambda acc, x: acc - x["weight"] ** 2
    )
    suffix = F.slice("entries", col("at") + 1, size("entries"))
    pairs = (
        sampled_profiles.select("*", posexplode("entries").alias("at", "first"))
        .withColumn("reach", sqrt(F.abs(suffix_norm_sq) / (_REACH_SHARE * min_cosine)))
        .filter(col("reach") ** 2 >= _REACH_SHARE * min_cosine)
        .select(*_WORD_KEYS, "size", "reach", "first", explode(suffix).alias("second"))
        .withColumn("signature", xxhash64("first.id", "second.id"))
    )
    is_singleton = col("first.id") == col("second.id")
    sampling_threshold = (
        _draw(col("signature")) * min_cosine**2 / (2 * _SIGNATURES_PER_MATCH)
    )
    threshold = when(is_singleton, _LONE_SHARE * min_cosine).otherwise(
        sampling_threshold
    )
    sig_weight = col("first.weight") * when(is_singleton, 1).otherwise(
        col("second.weight")
    )
    strength = (sig_weight / sqrt(threshold)).alias("strength")
    return pairs.filter(sig_weight >= threshold).select(
        "signature", *_WORD_KEYS, "size", "reach", strength
    )


def candidate_pairs(profiles: DataFrame, min_cosine: float) -> DataFrame:
    """Return the ``word, other`` pairs that share a signature.

    ``word`` has the shorter profile, and ``size`` is its number of entries.
    """
    factors = ("strength", "reach")
    band = F.hash(*(floor(_BANDS_PER_DOUBLING * log2(name)) for name in factors))
    postings = materialize(_postings(profiles, min_cosine).withColumn("band", band))

    # To limit skew, split long posting lists (per signature and band) into separately joined blocks.
    band_keys = ["signature", "band"]
    block_size = math.isqrt(ROWS_PER_KEY.of(profiles.sparkSession))
    band_stats = postings.groupBy(*band_keys).agg(
        count("*").alias("count"),
        ceil(count("*") / block_size).cast("int").alias("blocks"),
        *(F.max(name).alias(name) for name in factors),
    )

    def can_match(other: Column) -> Column:
        has_other_word = (other["band"] != col("band")) | (col("count") > 1)
        return has_other_word & (
            least(*(other[name] * col(name) for name in factors)) >= 1
        )

    band_matches = measured(
        band_stats.groupBy("signature")
        .agg(collect_list(struct("band", "count", "blocks", *factors)).alias("lists"))
        .select("*", inline("lists"))
        .select(
            *band_keys, "count", "blocks", F.filter("lists", can_match).alias("met")
        )
        .filter(size("met") > 0)
    )
    matched_postings = materialize(
        skew_join(postings, band_matches, band_keys, key_rows="count")
    )
    inverted_index = matched_postings.select(
        *band_keys,
        pmod(F.hash("word"), "blocks").alias("block"),
        struct("size", "word").alias("longer"),
        struct(*factors).alias("its"),
    )
    probes = matched_postings.withColumn("met", explode("met")).select(
        *("signature", "met.band", *_WORD_KEYS, "size", *factors),
        explode(sequence(lit(0), col("met.blocks") - 1)).alias("block"),
    )
    return (
        probes.join(inverted_index.hint("merge"), [*band_keys, "block"])
        .filter(struct("size", "word") < col("longer"))
        .filter(least(*(col("its")[name] * col(name) for name in factors)) >= 1)
        .select(*_WORD_KEYS, "size", col("longer.word").alias("other"))
        .distinct()
    )
