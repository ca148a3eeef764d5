"""Default stop word lists, used when none is provided. Scores depend on the list used."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

# Maps corpus codes to the names of Spark's built-in stop word lists.
_SPARK_LISTS = {
    "eng": "english",
    "fre": "french",
    "ger": "german",
    "ita": "italian",
    "rus": "russian",
    "spa": "spanish",
}

# Hebrew function words: pronouns, demonstratives, question words, prepositions, conjunctions,
# forms of "to be" and particles, one category per line.
_HEBREW = """
אני אתה את הוא היא אנחנו אנו אתם אתן הם הן
זה זאת זו אלה אלו הזה הזאת האלה
מי מה מתי איפה איך למה מדוע כמה האם
של על אל עם מן עד בין אצל לפני אחרי תחת בלי כמו לי לך לו לה לנו לכם להם בו בה בהם
או אבל אך אלא אם כי אשר כאשר כדי לכן גם
היה היתה הייתה היו יהיה תהיה להיות יש אין
לא כן כל רק עוד כבר אז כך שם כאן מאוד יותר
""".split()

# Punctuation that n-gram corpora tokenize as words. Applies to every language.
_PUNCTUATION = list(".,;:!?\"'()[]-*^־׳״")


def built_in_stop_words(spark: SparkSession, languages: Iterable[str]) -> DataFrame:
    """Return ``corpus, word`` rows for each language. Raises ``ValueError`` if one has no list."""
    entries = [
        {"corpus": language, "word": word}
        for language in languages
        for word in _load_stop_words(language) + _PUNCTUATION
    ]
    schema = pa.schema({"corpus": pa.string(), "word": pa.string()})
    return spark.createDataFrame(pa.Table.from_pylist(entries, schema))


def _load_stop_words(language: str) -> list[str]:
    if language == "heb":
        return _HEBREW
    if language not in _SPARK_LISTS:
        raise ValueError(
            f"there is no built-in stop list for {language!r}; pass your own"
        )
    return StopWordsRemover.loadDefaultStopWords(_SPARK_LISTS[language])
