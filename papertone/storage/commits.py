"""A commit protocol for exactly-once writes across job restarts.

Each attempt writes to its own folder and is committed by creating a `_COMMITTED` marker there. Nothing is
overwritten or deleted, so an interruption at any point leaves earlier output intact. Two jobs must not attempt
the same write concurrently.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from papertone.storage import files

COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class FileLayout:
    """A load's output format: `write` creates the files, `pattern` matches them, and `rename` gives final names."""

    write: Callable[[DataFrame, str], None]
    pattern: str = "part-*"
    rename: Callable[[str], str] = str


PARQUET_LAYOUT = FileLayout(lambda df, folder: df.write.parquet(folder))


def generate_write_name() -> str:
    """Generate a unique name for a one-off write."""
    return uuid4().hex


def validate_name(name: str) -> str:
    """Return `name`, or raise ValueError if it is not a safe path component."""
    if not re.fullmatch("[A-Za-z0-9][A-Za-z0-9_-]*", name):
        raise ValueError(
            f"a name may hold only letters, digits, '-' and '_', but is {name!r}"
        )
    return name


@contextmanager
def attempt(spark: SparkSession, write_folder: str) -> Iterator[str]:
    """Yield a new folder path for a write attempt, and commit it if the block exits without an exception."""
    attempt_folder = f"{write_folder}/{generate_write_name()[:12]}"
    yield attempt_folder
    files.touch(spark, f"{attempt_folder}/{COMMIT_MARKER}")


def find_committed_attempt(spark: SparkSession, write_folder: str) -> str | None:
    """Return the folder of a write's committed attempt, or None if there is none."""
    attempt_folders = (
        f"{write_folder}/{name}" for name in files.names(spark, write_folder, "*")
    )
    return next(
        (
            folder
            for folder in attempt_folders
            if files.exists(spark, f"{folder}/{COMMIT_MARKER}")
        ),
        None,
    )


def append_idempotent(
    df: DataFrame,
    path: str,
    load: str | None = None,
    layout: FileLayout = PARQUET_LAYOUT,
) -> int:
    """Append rows to a plain folder of files, unless a load with this name is already committed.

    Files are staged under `_loads`, which readers ignore, and then moved into `path`. A restart moves any remaining
    files instead of rewriting them, so neither batch nor streaming readers ever see a row twice.
    Returns the number of rows written by this call.
    """
    spark = df.sparkSession
    observation = Observation()
    if load and recover_append(spark, path, load, layout):
        return 0
    with attempt(
        spark, _load_folder(path, load or generate_write_name())
    ) as attempt_folder:
        layout.write(
            df.observe(observation, F.count("*").alias("rows")), attempt_folder
        )
    files.move_all(spark, attempt_folder, layout.pattern, path, layout.rename)
    return observation.get["rows"]


def recover_append(
    spark: SparkSession, path: str, load: str, layout: FileLayout = PARQUET_LAYOUT
) -> bool:
    """Return whether a load is committed and, if so, move its remaining staged files into `path`."""
    attempt_folder = find_committed_attempt(spark, _load_folder(path, load))
    if attempt_folder:
        files.move_all(spark, attempt_folder, layout.pattern, path, layout.rename)
    return attempt_folder is not None


def _load_folder(path: str, load: str) -> str:
    return f"{path}/_loads/{validate_name(load)}"
