"""The five sentiment labels, their report colours and sarcasm detection."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, when

# Report colour for each label, ordered from most negative to most positive.
COLORS = {
    "Very negative": "darkred",
    "Negative": "red",
    "Neutral": "black",
    "Positive": "lightgreen",
    "Very positive": "darkgreen",
}
LABELS = tuple(COLORS)
VERY_NEGATIVE, NEGATIVE, NEUTRAL, POSITIVE, VERY_POSITIVE = LABELS

# Words that negate the weight of the next word.
NEGATIONS = ("not", "no", "never")

# Sarcasm labels used in summaries.
SARCASTIC = "Sarcasm is detected"
NOT_SARCASTIC = "Sarcasm is not detected"


def sentiment_label(score: Column) -> Column:
    """Map a sentiment score (a sum of word weights) to its label."""
    return (
        when(score <= -3, VERY_NEGATIVE)
        .when(score < 0, NEGATIVE)
        .when(score == 0, NEUTRAL)
        .when(score < 3, POSITIVE)
        .when(score >= 3, VERY_POSITIVE)
    )


def normalise_label(sentiment: Column) -> Column:
    """Return the label if it exactly matches one of ``LABELS``, otherwise ``other``."""
    return when(sentiment.isin(*LABELS), sentiment).otherwise("other")


def is_negative(sentiment: Column) -> Column:
    return sentiment.isin(VERY_NEGATIVE, NEGATIVE)


def is_positive(sentiment: Column) -> Column:
    return sentiment.isin(POSITIVE, VERY_POSITIVE)


def is_star_rating(rating: Column) -> Column:
    """Check whether a rating is between 1 and 5, inclusive."""
    return rating.between(1, 5)


def is_sarcastic(rating: Column, sentiment: Column) -> Column:
    """Check whether the rating contradicts the sentiment; false for null or out-of-range input."""
    low_rated_positive = rating.isin(1, 2) & is_positive(sentiment)
    high_rated_negative = rating.isin(4, 5) & is_negative(sentiment)
    return coalesce(low_rated_positive | high_rated_negative, lit(False))


def sentiment_color(sentiment: Column) -> Column:
    """Return the label's colour, defaulting to the neutral colour for unknown labels."""
    color_map = create_map(*(lit(text) for entry in COLORS.items() for text in entry))
    return coalesce(color_map[sentiment], lit(COLORS[NEUTRAL]))


def sarcasm_label(flag: Column) -> Column:
    """Map a sarcasm flag to its summary label."""
    return when(flag, SARCASTIC).otherwise(NOT_SARCASTIC)
