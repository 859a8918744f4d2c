"""Tests for writing folders with many small files and reading each file once. All rows are synthetic."""

import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from papertone import schemas
from papertone.operators.versions import current_works_with_counts
from papertone.session import settings
from papertone.sources.csv_files import read_csv_folder, write_csv_bodies
from papertone.sources.dumps import read_parquet_per_source, write_parquet_per_source
from papertone.sources.store import read_store
from papertone.storage import partitions
from tests.helpers import (
    collect_multiset,
    parse_date,
    make_df,
    physical_plan,
    store,
    values,
    work,
    write_parquet_file,
)


def outputs(path):
    return sorted(Path(path).glob("file=*/*.parquet"))


def test_arrow_writer_matches_spark_writer_and_rerun_overwrites_outputs(
    spark, folder, monkeypatch
):
    names = [
        None,
        "",
        "é",
        *("".join(map(chr, range(start, start + 19))) for start in range(32, 127, 19)),
    ]
    works = store(
        spark,
        *(
            work(f"{n}", updated="2024-07-01", batch=name)
            for n in range(9)
            for name in names
        ),
    )
    works = works.repartition(2, "doi")
    arrow_dir = folder("by tasks 100%")
    spark_dir = folder("by spark")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        write_parquet_per_source(works, arrow_dir)
    with monkeypatch.context() as patch:
        patch.setattr(partitions, "MOUNTED", "other:")
        write_parquet_per_source(works, spark_dir)

    initial_files = outputs(arrow_dir)
    assert all("arrow" in pq.read_metadata(file).created_by for file in initial_files)
    assert [file.parent.name for file in initial_files] == [
        file.parent.name for file in outputs(spark_dir)
    ]
    assert collect_multiset(spark.read.parquet(arrow_dir)) == collect_multiset(
        spark.read.parquet(spark_dir)
    )
    write_parquet_per_source(works, arrow_dir)
    assert collect_multiset(
        spark.read.parquet(arrow_dir).drop("file")
    ) == collect_multiset(works)
    assert not set(initial_files) & set(outputs(arrow_dir))


def test_single_task_can_add_and_overwrite_partitions(spark, folder):
    for doi, names in (("earlier", "bd"), ("later", "abc")):
        works = store(spark, *(work(doi, batch=name) for name in names)).withColumn(
            "load_no", F.lit(1)
        )
        write_parquet_per_source(works.fillna("").coalesce(1), folder("out"))
    actual = collect_multiset(
        read_parquet_per_source(spark, folder("out")), "source_file", "doi"
    )
    assert actual == Counter(
        [("a", "later"), ("b", "later"), ("c", "later"), ("d", "earlier")]
    )


def test_failed_write_leaves_outputs_unchanged(spark, folder):
    write_parquet_per_source(store(spark, work("earlier", batch="0")), folder("out"))
    initial_files = outputs(folder("out"))
    failing_doi = F.when(F.col("id") < 19, "later").otherwise(
        F.raise_error(F.lit("stopped"))
    )
    columns = {
        "source_file": F.col("id").cast("string"),
        "doi": failing_doi,
        "creation_date": F.lit(""),
    }
    with pytest.raises(Exception, match="stopped"):
        write_parquet_per_source(
            spark.range(20, numPartitions=20).withColumns(columns), folder("out")
        )
    assert outputs(folder("out")) == initial_files
    assert values(read_store(spark, folder("out")), "doi") == ["earlier"]


def test_committing_staged_files_is_idempotent(tmp_path):
    (staged_file := tmp_path / "part-1").write_text("rows")
    batch = pa.record_batch({"value": ["a"], "draft": [str(staged_file)]})
    for _ in range(2):
        list(partitions._commit_staged_files([batch], str(tmp_path), "file"))
    assert [file.read_text() for file in outputs(tmp_path)] == ["rows"]


@pytest.mark.parametrize("read", [read_store, read_parquet_per_source])
def test_small_files_share_input_partitions_when_mixed_with_large_files(
    spark, folder, monkeypatch, read
):
    monkeypatch.setattr(partitions, "SMALL_FILE_BYTES", 8 << 10)
    n_files = 32 * spark.sparkContext.defaultParallelism
    dois_per_file = [[f"small {n}"] for n in range(n_files)] + [
        [f"large {n}" for n in range(5000)]
    ]
    for n, dois in enumerate(dois_per_file):
        write_parquet_file(
            f"{folder('out')}/file={n}/part.parquet", schemas.STORE, map(work, dois)
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        works = read(spark, folder("out"))
        assert works.rdd.getNumPartitions() == n_files // 16 + 1
        assert values(works, "doi") == sorted(
            doi for dois in dois_per_file for doi in dois
        )


def test_current_works_scans_each_format_once_from_a_single_root_path(spark, folder):
    for name in "abc":
        write_parquet_file(
            f"{folder('shared')}/file={name}/part.parquet", schemas.STORE, [work(name)]
        )
        Path(folder("shared"), f"2024-07-01_{name}.csv").write_text(
            f"{name},,,new,2022-01-01\n"
        )
    current_df = current_works_with_counts(read_store(spark, folder("shared")))
    scans = re.findall(
        r"FileScan (\w+) .*InMemoryFileIndex\((\d+) paths\)", physical_plan(current_df)
    )
    assert sorted(scans) == [("csv", "1"), ("parquet", "1")]
    assert collect_multiset(current_df, "doi", "abstract", "n_deliveries") == Counter(
        (name, "new", 2) for name in "abc"
    )


@pytest.mark.parametrize("n_tasks", [1, 3])
def test_rows_without_doi_are_not_deduplicated_and_count_once(spark, n_tasks):
    rows_without_doi = [work("")] * 4 + [
        work("", "other"),
        work(None),
        (None,) * 7,
        (None,) * 7,
    ]
    latest = work("a", "new", updated="2024-07-01")
    works = store(
        spark, *rows_without_doi, work("a", "old"), latest, latest
    ).repartition(n_tasks)
    assert collect_multiset(current_works_with_counts(works)) == Counter(
        [*((*row, 1) for row in rows_without_doi), (*latest, 3)]
    )


def test_csv_output_file_count_does_not_grow_with_task_count(spark, folder):
    bodies = [
        (f"{n}.csv", parse_date(f"2024-07-0{n % 2 + 1}"), f"{n},,,,\n")
        for n in range(24)
    ]
    write_csv_bodies(
        make_df(spark, schemas.TABLES["csv_batches"], bodies).repartition(6),
        folder("csv"),
        "earlier",
    )
    assert len(list(Path(folder("csv")).glob("*.csv"))) == 2
    expected = Counter(
        (name.removesuffix(".csv"), update_date) for name, update_date, _ in bodies
    )
    assert (
        collect_multiset(read_csv_folder(spark, folder("csv")), "doi", "update_date")
        == expected
    )
