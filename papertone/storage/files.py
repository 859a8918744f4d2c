"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Object stores implement a move as a copy, so large loads are moved in parallel.
FILES_PER_THREAD = 32
MAX_THREADS = 32


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    file_system, hadoop_path = _resolve(spark, f"{escape_glob(folder)}/{pattern}")
    return file_system.globStatus(hadoop_path) or []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted relative paths in a folder that match a glob pattern, or [] if the folder does not exist.

    Paths are fetched from the JVM as a single string, since one Py4J call per path takes seconds in a large folder.
    """
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        _glob_status(spark, folder, pattern) or None
    )
    joined = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        if paths
        else ""
    )
    return sorted(
        "/".join(path.split("/")[-1 - pattern.count("/") :])
        for path in joined.split("\0")
        if path
    )


def count(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in a folder that match a glob pattern."""
    return len(_glob_status(spark, folder, pattern))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to `target`, whose parent folder must exist."""
    file_system, source_path = _resolve(spark, source)
    if not file_system.rename(source_path, _hadoop_path(spark, target)):
        raise OSError(f"could not move {source} to {target}")


def move_all(
    spark: SparkSession,
    folder: str,
    pattern: str,
    target: str,
    rename: Callable[[str], str],
) -> None:
    """Move the files that match a glob pattern from `folder` to `target`, applying `rename` to each file name."""
    file_names = names(spark, folder, pattern)
    with ThreadPoolExecutor(
        min(len(file_names) // FILES_PER_THREAD + 1, MAX_THREADS)
    ) as pool:
        list(
            pool.map(
                lambda name: move(
                    spark, f"{folder}/{name}", f"{target}/{rename(name)}"
                ),
                file_names,
            )
        )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file. Return None if it is missing or unreadable, e.g. during a concurrent write."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    try:
        with closing(file_system.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode(errors="replace")
    except Py4JJavaError:
        return None


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. Raise FileExistsError if the path exists."""
    file_system, hadoop_path = _resolve(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
