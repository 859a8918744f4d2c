"""Versioned Parquet tables whose readers never see a partial write."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from papertone.storage import files
from papertone.storage.commits import (
    attempt,
    validate_name,
    find_committed_attempt,
    generate_write_name,
)
from papertone.storage.sizes import prepare_join_keys

# A small index file lists the latest versions, so that looking them up does not slow down as versions accumulate.
# It is rewritten before each write begins, and is valid only if its last line is the end marker.
RECENT_DIR = "_recent"
N_RECENT = 64
END_MARKER = "end"


@dataclass(frozen=True)
class Version:
    """A committed table version. The tag is a writer-supplied label for what the version includes."""

    number: int
    tag: str
    folder: str


def _parse_version_number(name: str) -> int:
    return int(name.partition("-")[0][1:])


@dataclass(frozen=True)
class VersionedTable:
    """A table where each write creates a full snapshot. Earlier versions stay readable.

    If no schema is given, each version is read with the schema it was written with.
    """

    spark: SparkSession
    path: str
    schema: str | None = None

    def history(self) -> Iterator[Version]:
        """Lazily yield the committed versions, newest first."""
        for name in self._names():
            if folder := find_committed_attempt(self.spark, f"{self.path}/{name}"):
                yield Version(
                    _parse_version_number(name), name.partition("-")[2], folder
                )

    def _names(self) -> Iterator[str]:
        """Yield the folder names of all versions, committed or not, newest first.

        The table folder is listed only after the index of recent versions is exhausted.
        """
        *recent, last_line = (
            files.read_text(self.spark, f"{self.path}/{RECENT_DIR}") or ""
        ).split("\n")
        recent = recent if last_line == END_MARKER else []
        yield from recent
        yield from sorted(set(self._listed()) - set(recent), reverse=True)

    def _listed(self) -> list[str]:
        return files.names(self.spark, self.path, "v[0-9]*-*")

    def expired(self, keep: int) -> list[str]:
        """Return the folders that a retention job can delete while retaining the latest `keep` versions."""
        oldest_retained = min(
            (version.number for version in islice(self.history(), max(keep, 1))),
            default=0,
        )
        return [
            f"{self.path}/{name}"
            for name in self._listed()
            if _parse_version_number(name) < oldest_retained
        ]

    def current(self) -> Version:
        """Return the current version, or raise ValueError if none has been published."""
        for version in self.history():
            return version
        raise ValueError(f"no table has been published at {self.path}")

    def latest_tag(self) -> str | None:
        """Return the tag of the current version, or None before the first write."""
        return next((version.tag for version in self.history()), None)

    def read(self, *versions: Version) -> DataFrame:
        """Read the given versions, defaulting to the current one.

        Before the first write, return an empty DataFrame if a schema is set, and raise ValueError otherwise.
        """
        if self.schema is None:
            return self.spark.read.parquet(
                *(version.folder for version in versions or [self.current()])
            )
        folders = (version.folder for version in versions or islice(self.history(), 1))
        return self.spark.read.schema(self.schema).parquet(*folders)

    @contextmanager
    def next_version(self, tag: str = "snapshot") -> Iterator[Version]:
        """Yield a new version to write and validate, and commit it if the block exits without an exception."""
        number = next((version.number for version in self.history()), 0) + 1
        name = f"v{number:010d}-{validate_name(tag)}"
        index_lines = dict.fromkeys(
            [name, *islice(self._names(), N_RECENT - 1), END_MARKER]
        )
        files.write_text(
            self.spark, f"{self.path}/{RECENT_DIR}", "\n".join(index_lines)
        )
        with attempt(self.spark, f"{self.path}/{name}") as folder:
            yield Version(number, tag, folder)

    def publish(self, rows: DataFrame, tag: str = "snapshot") -> Version:
        """Write the rows as the new current version."""
        with self.next_version(tag) as version:
            rows.write.parquet(version.folder)
        return version


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Publish the rows as the current version of the table at `path`, and read them back."""
    table = VersionedTable(rows.sparkSession, path, rows.schema.toNullable().toDDL())
    return table.read(table.publish(rows))


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the incoming rows.

    Reads apply the change sets to the latest full snapshot. By default, the last write wins for each key. A custom
    `merge` reduces rows to one per key instead, and must not depend on how they were batched into upserts.

    Once there are `max_change_sets` change sets, the next upsert compacts them into one. The snapshot is rewritten
    only when the changes reach `rewrite_share` of its row count, so upsert cost does not grow with table size.
    """

    spark: SparkSession
    path: str
    schema: str
    key: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    max_change_sets: int = 24
    rewrite_share: float = 0.2

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path, self.schema)

    def latest_tag(self) -> str | None:
        """Return the tag of the latest write, or None before the first write."""
        tag = self._table.latest_tag()
        return tag and tag.partition("-")[2]

    def layers(self) -> list[Version]:
        """Return the latest full snapshot followed by the change sets to apply to it. Other versions can be expired."""
        change_versions, found_compacted = [], False
        for version in self._table.history():
            if version.tag.startswith("full-"):
                return [version, *reversed(change_versions)]
            if not found_compacted:
                change_versions.append(version)
                found_compacted = version.tag.startswith("folded-")
        return []

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        base, *change_sets = [
            self._table.read(version) for version in self.layers()
        ] or [self._table.read()]
        return self._overlay(base, change_sets) if change_sets else base

    def last_written(self) -> DataFrame:
        """Read only the latest version, which covers every key in the most recent upsert."""
        return self._table.read()

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with the rows, which must have unique keys."""
        self._publish(rows, "full", tag)

    def upsert(self, rows: DataFrame, tag: str | None = None) -> None:
        """Upsert the rows, which must have unique keys."""
        versions = self.layers()
        if not versions:
            self.replace(rows, tag)
        elif len(versions) <= self.max_change_sets:
            self._publish(rows, "changes", tag)
        else:
            base, *change_sets = map(self._table.read, versions)
            if (
                self._table.read(*versions[1:]).count()
                < self.rewrite_share * base.count()
            ):
                self._publish(self._fold([*change_sets, rows]), "folded", tag)
            else:
                self.replace(self._overlay(base, [*change_sets, rows]), tag)

    def _publish(self, rows: DataFrame, kind: str, tag: str | None) -> None:
        self._table.publish(rows, f"{kind}-{tag or generate_write_name()}")

    def _fold(self, change_sets: list[DataFrame]) -> DataFrame:
        if len(change_sets) == 1:
            return change_sets[0]
        if self.merge:
            return self.merge(reduce(DataFrame.unionByName, change_sets))
        indexed_changes = (
            df.withColumn("layer", F.lit(index)) for index, df in enumerate(change_sets)
        )
        latest_values = (
            F.max_by(name, "layer").alias(name)
            for name in change_sets[0].columns
            if name != self.key
        )
        return (
            reduce(DataFrame.unionByName, indexed_changes)
            .groupBy(self.key)
            .agg(*latest_values)
        )

    def _overlay(self, base: DataFrame, change_sets: list[DataFrame]) -> DataFrame:
        """Apply change sets to the base snapshot, which is not shuffled if the changed keys can be broadcast."""
        changed_keys = prepare_join_keys(
            reduce(DataFrame.union, (df.select(self.key) for df in change_sets))
        )
        changes = self._fold(change_sets)
        if self.merge:
            changes = self.merge(
                base.join(changed_keys, self.key, "left_semi").unionByName(changes)
            )
        return base.join(changed_keys, self.key, "left_anti").unionByName(changes)
