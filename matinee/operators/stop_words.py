"""Stop word removal with two lists: one for text cleaning and one for vectorization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

CLEAN, VECTOR = "clean", "vector"
# Maximum number of words to inline in the query plan; longer lists use an anti join.
MAX_INLINE_WORDS = 5000


class StopWords:
    """Stop word lists backed by a table with columns ``word, list_name``."""

    def __init__(self, stop_words_df: DataFrame):
        self._table = stop_words_df
        rows = stop_words_df.take(MAX_INLINE_WORDS + 1)
        self._inline = rows if len(rows) <= MAX_INLINE_WORDS else None

    @classmethod
    def english(cls, spark: SparkSession) -> StopWords:
        """Build both lists from Spark's default English stop words."""
        words = StopWordsRemover.loadDefaultStopWords("english")
        rows = [(word, name) for word in words for name in (CLEAN, VECTOR)]
        return cls(spark.createDataFrame(rows, "word string, list_name string"))

    def remove(
        self, df: DataFrame, key: Sequence[str], column: str, list_name: str
    ) -> DataFrame:
        """Remove the named list's words from the array ``column``. ``key`` must be unique."""
        if self._inline is not None:
            words = [row.word for row in self._inline if row.list_name == list_name]
            return df.withColumn(
                column, F.filter(column, lambda word: ~word.isin(words))
            )

        stop_words_df = self._table.filter(col("list_name") == list_name).select("word")
        filtered_df = (
            df.select(*key, posexplode(column).alias("at", "word"))
            .join(stop_words_df, "word", "anti")
            .groupBy(*key)
            .agg(sort_array(collect_list(struct("at", "word")))["word"].alias("_kept"))
        )
        remaining = coalesce("_kept", F.slice(column, 1, 0))
        return (
            df.join(filtered_df, list(key), "left")
            .withColumn(column, remaining)
            .select(*df.columns)
        )
