"""Direct binary file I/O from tasks, on storage shared by all executors."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import SparkSession

from papertone.storage import files


def resolve_new_folder_uri(spark: SparkSession, path: str) -> str:
    """Return the full URI of a new output folder. Raise FileExistsError if it exists, to avoid mixing outputs."""
    if files.exists(spark, path):
        raise FileExistsError(path)
    return files.qualify_path(spark, path)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return LocalFileSystem(), re.sub("^file:(//)?", "", uri)
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


def is_file(uri: str) -> bool:
    """Return whether the URI points to an existing file, as opposed to a folder."""
    file_system, path = _resolve_uri(uri)
    return file_system.get_file_info(path).type == FileType.File


def can_open(uri: str) -> bool:
    """Return whether PyArrow can access a file written by Spark.

    PyArrow does not support all of Hadoop's file systems and credentials.
    """
    try:
        return is_file(uri)
    except (OSError, pa.ArrowException):
        return False


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file, and rename the file to `name` once the write completes.

    A failed task leaves at most a hidden file behind, and its retry writes to the same final name.
    """
    file_system, path = _resolve_uri(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/_{uuid4().hex}.open"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")
