"""Extract collocations and longer phrases from raw text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lag,
    lead,
    lit,
    size,
    split,
    when,
)

from textlens.operators.counting import BIGRAM_KEYS, bigram_counts
from textlens.operators.joins import skew_join
from textlens.operators.network import undirected_links
from textlens.operators.partitioning import text_in_shares
from textlens.operators.scoring import score_pairs
from textlens.operators.selection import Thresholds, collocations_from_counts
from textlens.operators.stop_words import remove_stop_bigrams
from textlens.operators.text import adjacent_pairs, sentence_windows, token_windows
from textlens.scratch import materialize

_SENTENCE_KEYS = ("task_id", "sent_pos")


def collocations_by_language(
    documents: DataFrame, stop_words: Sequence[str], thresholds: Thresholds
) -> DataFrame:
    """Find collocations per ``lang`` among the case-sensitive bigrams of ``text``.

    Documents with a null language form a separate group.
    """
    by = ["has_lang", "lang"]
    with text_in_shares(documents) as documents:
        keyed_df = documents.withColumn("has_lang", col("lang").isNotNull()).fillna(
            "", ["lang"]
        )
        pairs = adjacent_pairs(token_windows(keyed_df, "text"))
        has_stop_word = col("w1").isin(*stop_words) | col("w2").isin(*stop_words)
        collocations = collocations_from_counts(
            bigram_counts(pairs.filter(~has_stop_word), by), thresholds, by
        )
    return collocations.withColumn("lang", when(col("has_lang"), col("lang"))).drop(
        "has_lang"
    )


def review_pair_counts(
    reviews: DataFrame, stop_words: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count lowercase bigrams within review sentences, excluding those with stop words."""
    pairs = adjacent_pairs(sentence_windows(reviews))
    return bigram_counts(remove_stop_bigrams(pairs, stop_words), by)


def conjunction_edges(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Build edges between words conjoined by ``and``, weighted by co-occurrence count.

    Such words tend to share their polarity (Hatzivassiloglou and McKeown, 1997).
    """
    pairs = (
        sentence_windows(reviews)
        .filter((col("pos") > 1) & (col("w1") == "and"))
        .groupBy(col("w0").alias("w1"), "w2")
        .agg(count("*").alias("weight"))
    )
    return undirected_links(remove_stop_bigrams(pairs, stop_words))


def grow_phrases(
    tasks: DataFrame,
    stop_words: DataFrame,
    num_iterations: int = 3,
    min_count: int = 5,
    min_npmi: float = 0.7,
) -> DataFrame:
    """Build and count phrases by iteratively merging strongly associated adjacent units.

    A unit is a token or an already merged phrase, so each iteration can double a phrase's length.
    """
    tokens = sentence_windows(tasks).select(
        *_SENTENCE_KEYS, "pos", col("w2").alias("w1")
    )
    # Stop words are never merged; the gaps they leave in ``pos`` prevent merging across them.
    units = skew_join(tokens, stop_words.toDF("w1"), ["w1"], "anti")
    units = units.withColumn("width", lit(1))
    for _ in range(num_iterations):
        pairs = materialize(_with_next_unit(units))
        pair_counts = (
            pairs.filter(col("w2").isNotNull())
            .groupBy(lit("reviews").alias("corpus"), *BIGRAM_KEYS)
            .agg(count("*").alias("c12"))
        )
        scored_df = score_pairs(
            remove_stop_bigrams(pair_counts, stop_words), ["corpus"]
        )
        collocations = scored_df.filter(
            (col("c12") >= min_count) & (col("npmi") >= min_npmi)
        )
        units = _merge_adjacent_units(
            pairs,
            materialize(collocations.select(*BIGRAM_KEYS, lit(True).alias("binds"))),
        )
    return (
        units.filter(col("width") > 1)
        .groupBy(col("w1").alias("phrase"), col("width").alias("token_count"))
        .agg(count("*").alias("occurrences"))
    )


def _with_next_unit(units: DataFrame) -> DataFrame:
    """Add the next adjacent unit as ``w2``, and drop isolated tokens that cannot be merged."""
    is_adjacent = lead("pos").over(_sentence_window()) == col("pos") + col("width")
    return (
        units.withColumn("w2", when(is_adjacent, lead("w1").over(_sentence_window())))
        .withColumn("follows", lag("w2").over(_sentence_window()).isNotNull())
        .filter(col("w2").isNotNull() | col("follows") | (col("width") > 1))
        .drop("follows")
    )


def _merge_adjacent_units(pairs: DataFrame, collocations: DataFrame) -> DataFrame:
    """Greedily merge pairs found in ``collocations`` left to right, using each unit at most once.

    In a run of overlapping collocations, every other pair is merged, starting with the first.
    """
    row_number = F.row_number().over(_sentence_window())
    is_run_start = lag("binds").over(_sentence_window()).isNull()
    unit = when(col("binds"), concat_ws(" ", *BIGRAM_KEYS)).otherwise(col("w1"))
    return (
        skew_join(pairs, collocations, BIGRAM_KEYS, "left")
        .withColumns({"number": row_number, "start": when(is_run_start, row_number)})
        .withColumn("offset", col("number") - F.max("start").over(_sentence_window()))
        .filter(col("offset").bitwiseAND(1) == 0)
        .select(
            *_SENTENCE_KEYS,
            "pos",
            unit.alias("w1"),
            size(split(unit, " ")).alias("width")
        )
    )


def _sentence_window() -> WindowSpec:
    return Window.partitionBy(*_SENTENCE_KEYS).orderBy("pos")
