"""Graph queries over words and authors."""

from pyspark.sql import DataFrame, SparkSession

from papertone.operators import components, word_graphs
from papertone.sources.data_folder import read_spread, read_table


def central_words(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Score words by PageRank centrality in the abstracts' word adjacency graph instead of by raw frequency."""
    works = read_spread(spark, data_dir, "stored_works")
    stop_words = read_table(spark, data_dir, "stop_words")
    return word_graphs.word_centrality(works, stop_words, iterations)


def lexicon_expansion(
    spark: SparkSession, data_dir: str, *, iterations: int = 5
) -> DataFrame:
    """Infer sentiment for words missing from the lexicon by propagating known weights between co-occurring words."""
    lexicon, stop_words = (
        read_table(spark, data_dir, table) for table in ("lexicon", "stop_words")
    )
    return word_graphs.expand_lexicon(
        read_spread(spark, data_dir, "stored_works"), lexicon, stop_words, iterations
    )


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-authorship graph."""
    return components.coauthor_groups(read_spread(spark, data_dir, "landed_records"))
