"""Group words into families: connected components of the collocation graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from textlens.operators.components import connected_components
from textlens.operators.counting import DECADE_KEYS
from textlens.operators.joins import measured, skew_join


def word_families(bigrams: DataFrame, by: Sequence[str] = DECADE_KEYS) -> DataFrame:
    """Return each connected ``word`` with its ``family`` and ``family_size``.

    A family is identified by its lexicographically smallest word.
    """
    edges = bigrams.select(*by, col("w1").alias("a"), col("w2").alias("b"))
    members = connected_components(edges, by).withColumnRenamed("node", "word")
    families = members.groupBy(*by, "label").agg(
        F.min("word").alias("family"),
        count("*").alias("family_size"),
        count("*").alias("rows"),
    )
    return skew_join(members, measured(families), [*by, "label"], key_rows="rows").drop(
        "label"
    )
