"""Read the project's input tables from a data directory, where each is stored as NAME.parquet."""

from pyspark.sql import DataFrame, SparkSession

from papertone import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which can be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_raw_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the dump files, backfill responses and daily feed responses, in that order."""
    return [
        read_table(spark, data_dir, name)
        for name in ("dump_files", "cursor_pages", "offset_pages")
    ]


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input has so few partitions that at least half would be idle.

    Tokenizing text and parsing JSON cost far more than reading the data. Large tables are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and repartition it if needed, for jobs that parse the text or body of every row."""
    return repartition_if_needed(read_table(spark, data_dir, name))
