"""Read and write the daily feed's headerless five-column CSV format.

Fields containing a comma, quote, backslash or line feed are double-quoted, with quotes and backslashes escaped by
a backslash. The format has no harvest date column, so the date is the file name prefix: `2024-07-01_....csv`.
Readers return the five string columns, `source_file`, `update_date`, and `malformed`, which holds the raw record
if it does not have exactly five fields.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from papertone import schemas
from papertone.functions.columns import evaluate_once, source_file_name
from papertone.functions.dates import to_date_strict
from papertone.storage.commits import FileLayout, append_idempotent, validate_name

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_RECORD = rf'(?s)(?:{_QUOTED}|[^"\n]++|")++'
_FIELD = rf"(?s)\G({_QUOTED}|[^,]*+),"


def _write(works: DataFrame, folder: str) -> None:
    """Write CSV partitioned by day. The rare DOIs that start with a BOM are quoted, as readers strip a leading BOM."""
    options = {
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    has_bom = F.col("doi").startswith("\ufeff").eqNullSafe(True)
    observation = Observation()
    without_bom = works.observe(observation, F.count_if(has_bom).alias("marked")).where(
        ~has_bom
    )
    without_bom.write.partitionBy("day").csv(folder, **options)
    if observation.get["marked"]:
        works.where(has_bom).write.partitionBy("day").csv(
            folder, "append", quoteAll=True, **options
        )


def _day_partition(df: DataFrame) -> Column:
    update_date = F.col("update_date") if "update_date" in df.columns else F.lit(None)
    return F.coalesce(update_date.cast("string"), F.lit("undated")).alias("day")


def _day_prefixed_layout(
    write: Callable[[DataFrame, str], None], load: str | None
) -> FileLayout:
    """Return a layout that renames files partitioned by `day` to `DAY_LOAD_part-....csv`."""

    def rename(staged_path: str) -> str:
        day, part_file = staged_path.removeprefix("day=").split("/")
        return (
            "_".join(filter(None, (day, load, part_file.rpartition(".")[0]))) + ".csv"
        )

    return FileLayout(write, "day=*/part-*", rename)


def is_from_load(load: str) -> Column:
    """Return a predicate matching records written by the given load. Filtering on it prunes the files scanned."""
    return F.col("source_file").rlike(f"^[^_]+_{validate_name(load)}_part-")


def append_csv(
    works: DataFrame, path: str, load: str | None = None, files: int | None = None
) -> int:
    """Append works to a directory, idempotently per load, and return the number of rows written.

    Quotes, line breaks, surrounding whitespace and empty strings are preserved. Rows with an `update_date` go to one
    file per date, or several for high-volume dates. `files` sets a fixed task count; use it for small batches only.
    """
    output_df = works.select(
        *schemas.TEXT_COLUMNS,
        F.col("creation_date").cast("string"),
        _day_partition(works),
    )
    if files:
        output_df = output_df.repartition(files)
    elif "update_date" in works.columns:
        output_df = output_df.hint("rebalance", "day")
    return append_idempotent(output_df, path, load, _day_prefixed_layout(_write, load))


def write_csv_bodies(files: DataFrame, path: str, load: str) -> None:
    """Write CSV contents stored as `(update_date, body)` rows to a directory, leaving the records unchanged."""
    bodies = files.where(F.col("body") != "").select(
        F.regexp_replace("body", r"\n\z", "").alias("value"), _day_partition(files)
    )
    layout = _day_prefixed_layout(
        lambda df, folder: df.write.partitionBy("day").text(folder), load
    )
    append_idempotent(bodies.hint("rebalance", "day"), path, load, layout)


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the `*.csv` files under a directory."""
    return csv_records(spark.read, path)


def csv_records(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    """Read the `*.csv` files at or under the given paths with a batch or streaming reader."""
    records = (
        reader.schema(f"{schemas.WORK_AS_TEXT}, malformed string")
        .options(pathGlobFilter="*.csv", recursiveFileLookup=True)
        .options(multiLine=True, lineSep="\n", columnNameOfCorruptRecord="malformed")
        .csv(path)
    )
    # Prevent column pruning, because Spark checks a record's field count against the columns being read.
    record = evaluate_once(F.struct(*records.columns)).alias("record")
    update_date = to_date_strict(F.substring_index("source_file", "_", 1)).alias(
        "update_date"
    )
    return records.select(source_file_name().alias("source_file"), record).select(
        "source_file", update_date, "record.*"
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.regexp_replace(unquoted, r'\\(["\\])', "$1")
    ).otherwise(field)


def parse_csv_bodies(files: DataFrame) -> DataFrame:
    """Parse CSV contents stored as `(file_name, update_date, body)` rows into records."""
    records = files.select(
        F.col("file_name").alias("source_file"),
        "update_date",
        F.explode(F.regexp_extract_all("body", F.lit(_RECORD), 0)).alias("record"),
    )
    fields = F.regexp_extract_all(F.concat("record", F.lit(",")), F.lit(_FIELD), 1)
    return records.withColumn("fields", evaluate_once(fields)).select(
        "source_file",
        "update_date",
        *(
            _unquote_field(F.get("fields", index)).alias(name)
            for index, name in enumerate(schemas.WORK_COLUMNS)
        ),
        F.when(F.size("fields") != len(schemas.WORK_COLUMNS), F.col("record")).alias(
            "malformed"
        ),
    )
