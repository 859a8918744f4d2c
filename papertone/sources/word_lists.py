"""Readers for the lexicon and stop word tables, with small English defaults for getting started."""

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from papertone import schemas

# Sentiment words used in abstracts, grouped by weight.
DEFAULT_WEIGHTS = {
    3: "breakthrough excellent exceptional outstanding remarkable",
    2: "accurate beneficial effective efficient good promising reliable robust successful superior valuable",
    1: "advantage better enhanced feasible improved improvement safe stable suitable useful",
    -1: "challenging costly difficult lack limitation limited problem risk uncertain unclear weak",
    -2: "adverse bad damage failed failure harmful inaccurate inadequate ineffective poor threat toxic worse",
    -3: "catastrophic devastating disastrous fatal severe",
}


def read_lexicon(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Return the lexicon at `path`, or the default: distinct lowercase words with an integer `weight`."""
    if path:
        return spark.read.schema(schemas.LEXICON).parquet(path)
    entries = [
        {"word": word, "weight": weight}
        for weight, words in DEFAULT_WEIGHTS.items()
        for word in words.split()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(entries), schemas.LEXICON)


def read_stop_words(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Return the lowercase words to exclude from word clouds, from `path` or Spark's English defaults."""
    if path:
        return spark.read.schema(schemas.STOP_WORDS).parquet(path)
    return spark.createDataFrame(
        pa.table({"word": StopWordsRemover.loadDefaultStopWords("english")})
    )
