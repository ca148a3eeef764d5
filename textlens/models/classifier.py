"""Bag-of-words logistic regression shared by all three text models."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, get, lit

from textlens.scratch import materialize, scratch_scope

_HASHED_TERMS_SQL = """
SELECT *, transform(terms, term -> string(pmod(xxhash64(term), {buckets}))) AS buckets FROM __THIS__
"""


@dataclass(frozen=True)
class TermClassifier:
    """Logistic regression classifier over hashed terms.

    ``terms_sql`` adds ``terms``, an array of strings, to the table ``__THIS__``. It is written in
    SQL so that it is saved with the model, which any Spark application can then apply. ``penalty``
    is the L2 regularization strength relative to the total log loss, so its effect shrinks as the
    training set grows.

    There is no minimum term frequency: every term is hashed into one of ``hash_buckets`` buckets,
    and each used bucket gets a weight. The bucket count bounds the size of the model, which every
    task holds in memory.
    """

    terms_sql: str
    labels: tuple
    penalty: float
    iterations: int = 30
    hash_buckets: int = 1 << 20

    @scratch_scope()
    def fit(self, examples: DataFrame, label: Column) -> PipelineModel:
        """Train on the examples whose ``label`` is one of ``labels``."""
        term_extractor = SQLTransformer(statement=self.terms_sql)
        term_hasher = SQLTransformer(
            statement=_HASHED_TERMS_SQL.format(buckets=self.hash_buckets)
        )
        # The metadata keeps every class in the model, even those absent from the training data.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(self.labels)}}
        label_position = array_position(lit(list(self.labels)), label)
        label_index = (label_position - 1).alias("label", metadata=label_metadata)
        labelled_df = examples.filter(label.isin(*self.labels))
        hashed_df = term_hasher.transform(term_extractor.transform(labelled_df))
        train_df = materialize(hashed_df.select("buckets", label_index))
        n_examples = train_df.count()
        if not n_examples:
            raise ValueError("there are no labelled examples to train on")
        # The vocabulary can hold every bucket. Indexing only used ones keeps small models fast to fit.
        vectorizer = CountVectorizer(
            inputCol="buckets",
            outputCol="features",
            vocabSize=self.hash_buckets,
            binary=True,
        ).fit(train_df)
        lr_model = LogisticRegression(
            regParam=self.penalty / n_examples,
            maxIter=self.iterations,
            standardization=False,
        ).fit(vectorizer.transform(train_df))
        return PipelineModel([term_extractor, term_hasher, vectorizer, lr_model])

    def predict(self, model: PipelineModel, df: DataFrame) -> DataFrame:
        """Add the ``predicted`` label and ``chances``, class probabilities in ``labels`` order."""
        predicted_label = get(lit(list(self.labels)), col("prediction").cast("int"))
        return model.transform(df).select(
            *df.columns,
            predicted_label.alias("predicted"),
            vector_to_array("probability").alias("chances"),
        )


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Save a model to a new path and reload it, so that evaluation uses the persisted artifact."""
    model.save(path)
    return PipelineModel.load(path)
