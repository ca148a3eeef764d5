"""Annotate reviews using either word lists or trained models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from textlens.models.sentiment import label_reviews
from textlens.models.tagger import tag_reviews
from textlens.operators.annotation import TASK_KEY, annotate


@dataclass(frozen=True)
class Annotator:
    """``scorer`` is a lexicon or a sentiment model; ``tagger`` is a gazetteer or a tagger model."""

    scorer: DataFrame | PipelineModel
    tagger: DataFrame | PipelineModel

    def __call__(self, reviews: DataFrame, key: Sequence[str] = TASK_KEY) -> DataFrame:
        """Replace the text of each readable review with its ``sentiment`` and ``entities``."""
        word_lists = {}
        if isinstance(self.tagger, PipelineModel):
            reviews = tag_reviews(reviews, self.tagger, key)
        else:
            word_lists["gazetteer"] = self.tagger
        if isinstance(self.scorer, PipelineModel):
            reviews = label_reviews(reviews, self.scorer)
        else:
            word_lists["lexicon"] = self.scorer
        if word_lists:
            return annotate(reviews, key=key, **word_lists)
        return reviews.drop("review_text")
