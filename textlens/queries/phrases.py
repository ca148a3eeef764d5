"""Queries that extract collocations from raw text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textlens.functions.sentiment import is_star_rating
from textlens.operators.counting import BIGRAM_KEYS
from textlens.operators.network import spread_polarity
from textlens.operators.phrases import (
    collocations_by_language,
    conjunction_edges,
    grow_phrases,
    review_pair_counts,
)
from textlens.operators.scoring import score_pairs
from textlens.operators.selection import Thresholds, top_frequent_pairs
from textlens.queries import sql
from textlens.queries.shared import InputTables

# The most common function words in the documents' languages.
DOCUMENT_STOP_WORDS = tuple(
    "the of and to a in is that it for de la der die und le".split()
)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract collocations per language directly from the document text."""
    documents = InputTables(spark, data_dir).texts("documents")
    thresholds = Thresholds(min_npmi=0.95, min_rel=0.000035)
    collocations = collocations_by_language(documents, DOCUMENT_STOP_WORDS, thresholds)
    return collocations.select(
        "lang", *BIGRAM_KEYS, "c12", "npmi", "rel_npmi", "score_rank"
    )


_DOCUMENT_COUNTS = f"""
SELECT lang, w1, w2, count(*) AS c12
FROM (
    SELECT lang, unnest(words[:-2]) AS w1, unnest(words[2:]) AS w2
    FROM (SELECT lang, {sql.tokens_expr("text")} AS words FROM documents) WHERE len(words) > 1
)
WHERE w1 NOT IN {DOCUMENT_STOP_WORDS} AND w2 NOT IN {DOCUMENT_STOP_WORDS} GROUP BY ALL
"""
DOCUMENT_COLLOCATIONS_SQL = f"""
SELECT lang, w1, w2, c12, npmi, rel_npmi, score_rank
FROM ({sql.select_collocations(_DOCUMENT_COUNTS, 0.95, 0.000035, "lang")})
"""


def review_collocations_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 bigrams by NPMI per star rating, among those seen at least three times."""
    inputs = InputTables(spark, data_dir)
    rated_reviews = inputs.texts("review_tasks").filter(is_star_rating(col("rating")))
    counts = review_pair_counts(rated_reviews, inputs.english_stop_words(), ["rating"])
    scored = score_pairs(counts, ["rating"])
    return top_frequent_pairs(scored, min_count=3, places=50, by=["rating"])


_RATING_COUNTS = f"""
SELECT rating, previous AS w1, term AS w2, count(*) AS c12
FROM ({sql.tokens()}) JOIN review_tasks USING (task_id)
WHERE rating BETWEEN 1 AND 5 AND previous IS NOT NULL
    AND previous NOT IN ({sql.ENGLISH_STOP_WORDS}) AND term NOT IN ({sql.ENGLISH_STOP_WORDS})
GROUP BY ALL
"""
_RATING_CANDIDATES = (
    f"FROM ({sql.scored(_RATING_COUNTS, 'rating')}) WHERE c12 >= 3 AND npmi < 1"
)
COLLOCATIONS_BY_RATING_SQL = f"""
SELECT rating, place, w1, w2, c12, npmi
FROM ({sql.top_n(_RATING_CANDIDATES, "rating", "npmi DESC, w1, w2", 50)})
"""


def review_phrase_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build phrases longer than two words with three rounds of scoring and merging collocations."""
    inputs = InputTables(spark, data_dir)
    return grow_phrases(inputs.texts("review_tasks"), inputs.english_stop_words())


def lexicon_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate polarity from lexicon words to unknown words linked to them by "and" in reviews."""
    inputs = InputTables(spark, data_dir)
    edges = conjunction_edges(inputs.texts("review_tasks"), inputs.english_stop_words())
    return spread_polarity(edges, inputs.lexicon())
