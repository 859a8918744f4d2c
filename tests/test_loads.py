"""Tests for load jobs against real folders: output files, quarantined records and rerun behavior."""

import json
import random
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest

from papertone import schemas
from papertone.jobs import loads
from papertone.jobs.compaction import compact_folder, compact_store
from papertone.jobs.loads import LoadReport
from papertone.jobs.resumable_backfill import ResumableBackfill
from papertone.operators.filters import filter_created
from papertone.plans.ingest import feeds_to_shared_folder
from papertone.session import settings
from papertone.sources.csv_files import (
    append_csv,
    is_from_load,
    read_csv_folder,
    parse_csv_bodies,
)
from papertone.sources.dumps import read_dump, read_parquet_per_source
from papertone.sources.mixed_folder import (
    report_malformed,
    normalize_work_columns,
    union_feeds,
)
from papertone.sources.pages import DOI_ONLY_SCHEMA
from papertone.sources.store import append_parquet, read_store
from papertone.storage import files
from papertone.storage.quarantine import Quarantine
from tests.helpers import (
    Stop,
    collect_multiset,
    parse_date,
    make_df,
    item,
    page,
    physical_plan,
    make_response,
    rows,
    fail_on_call,
    store,
    values,
    work,
    write_parquet_file,
)
from tests.odd_tables import write_data_folder


def dump(*dois):
    return json.dumps({"items": [item(doi) for doi in dois]}, indent=2).encode()


def write_folder(path, contents):
    for name, content in contents.items():
        (Path(path) / name).parent.mkdir(parents=True, exist_ok=True)
        (Path(path) / name).write_bytes(content)
    return path


def test_dump_load_writes_one_output_per_readable_file(spark, folder):
    # The malformed files are synthetic.
    contents = {
        "a.json": dump("a1", None),
        "b copy+1.json": dump("b1"),
        "none.json": dump(),
        "zero.json": b"",
    }
    contents |= {
        "cut.json": b'{"items": [ {',
        "moved.json": b"{}",
        "latin.json": b'{"items": ["\xe9"]}',
    }
    contents |= {
        name: dump("skipped")
        for name in ("c.JSON", "c.json.bak", "old/c.json", "year=2020/c.json")
    }
    source_dir = write_folder(folder("in"), contents)

    assert loads.load_dump_folder(
        spark, source_dir, folder("out"), folder("held")
    ) == LoadReport(3, 4)
    output_df = read_parquet_per_source(spark, folder("out"))
    assert sorted(rows(output_df, "source_file", "doi")) == [
        ("a", ""),
        ("a", "a1"),
        ("b copy+1", "b1"),
    ]
    files_per_partition = Counter(
        file.parent.name for file in Path(folder("out")).rglob("*.parquet")
    )
    assert files_per_partition == {"file=a": 1, "file=b copy+1": 1, "file=none": 1}
    assert sorted(
        rows(Quarantine(spark, folder("held")).rejects(), "origin", "reason")
    ) == [
        ("cut.json", "bad_json"),
        ("latin.json", "bad_json"),
        ("moved.json", "no_items"),
        ("zero.json", "bad_json"),
    ]
    assert (
        read_dump(spark, source_dir).count()
        == read_store(spark, folder("out")).count()
        == 3
    )


def test_dump_rerun_overwrites_only_outputs_of_readable_files(spark, folder):
    initial_dir = write_folder(
        folder("first"), {f"{name}.json": dump(f"{name}1") for name in "abcd"}
    )
    rerun_contents = {
        "a.json": dump("a2"),
        "b.json": dump(),
        "c.json": b"{",
        "e.json": dump("e2"),
    }
    rerun_dir = write_folder(folder("second"), rerun_contents)
    loads.load_dump_folder(spark, initial_dir, folder("out"), folder("held"))
    unchanged_files = sorted(Path(folder("out")).glob("file=[cd]/*.parquet"))
    for _ in range(2):
        loads.load_dump_folder(spark, rerun_dir, folder("out"), folder("held"))
        assert values(read_parquet_per_source(spark, folder("out")), "doi") == [
            "a2",
            "c1",
            "d1",
            "e2",
        ]
    assert sorted(Path(folder("out")).glob("file=[cd]/*.parquet")) == unchanged_files


def test_response_body_must_be_a_single_strict_json_value(spark):
    valid = [
        "{}",
        " {}\n",
        "[]",
        "7",
        "null",
        '"text"',
        '{"a": 1, "a": 2}',
        '{"message": ["not a page"]}',
    ]
    # Deliberately malformed in ways that a lenient parser would accept.
    invalid = [None, "", " ", "{} x", "{}{}", "{},{}", "{}}", "{}]"]
    invalid += ['{"message": {"items": [{"DOI": "z"}]}}],"x":[1', '{},null],"x":[1']
    invalid += ["{'a': 1}", '{"a": NaN}', '{"a": 1,}', '{"a": "\n"}']
    bodies = (
        valid + invalid + [page(["a", "b"])[:length] for length in range(1, 330, 7)]
    )
    responses = make_df(
        spark,
        schemas.CURSOR_RESPONSES,
        [make_response(n, 1, "*", body) for n, body in enumerate(bodies)],
    )
    expected = [(None, 0)] * len(valid) + [("bad_json", 0)] * (len(bodies) - len(valid))
    assert rows(DOI_ONLY_SCHEMA(responses), "failure", "n_items") == expected


CURSOR_RESPONSES = [
    make_response(1, 1, "*", "Too many requests", status=429),
    make_response(2, 1, "*", page(["a", {"type": "note"}], "c1")),
    make_response(2, 1, "*", page(["a", {"type": "note"}], "c1")),
    make_response(3, 1, "*", page(["second answer"], "c1")),
    make_response(4, 1, "c1", page(["b"], "c2"), fetched="2024-08-01 00:00"),
    make_response(5, 1, "c2", page(["c"], "*")),
    make_response(6, 2, "*", page(["d"], "lost")),
    make_response(7, 2, "past the gap", page(["unreached"])),
]

OFFSET_RESPONSES = [
    make_response(1, 1, 0, page(["e", None], total=21)),
    make_response(2, 1, 20, page(["f"])),
    make_response(3, 2, 0, page(["g"], total=45), updated="2024-07-02"),
    make_response(4, 2, 40, page(["unreached"], total=45), updated="2024-07-02"),
]


def test_backfill_appends_to_store_and_reports_rejects_and_incomplete_harvests(
    spark, folder
):
    append_parquet(store(spark, work("earlier")), folder("store"))
    out_of_range = make_response(8, 3, "*", page(["other day"]), updated="2024-07-02")
    responses = make_df(
        spark, schemas.CURSOR_RESPONSES, [*CURSOR_RESPONSES, out_of_range]
    )
    report = loads.load_backfill(
        responses, "2024-07-01", "2024-07-01", folder("store"), folder("held")
    )

    assert report == LoadReport(records_added=4, rejected=2, incomplete_harvests=1)
    assert values(read_store(spark, folder("store")), "doi") == [
        "a",
        "b",
        "c",
        "d",
        "earlier",
    ]
    quarantine = Quarantine(spark, folder("held"))
    assert sorted(rows(quarantine.rejects())) == [
        ("backfill", "1", 0, "http_error", "Too many requests"),
        ("backfill", "2", 2, "missing_doi", '{"type":"note"}'),
    ]
    assert rows(quarantine.incomplete()) == [("backfill", 2, "lost")]


def test_daily_load_writes_headerless_csv_from_start_date(spark, folder):
    responses = make_df(spark, schemas.OFFSET_RESPONSES, OFFSET_RESPONSES)
    assert loads.load_daily(
        responses, "2024-07-02", folder("csv"), folder("held")
    ) == LoadReport(1, 0, 1)
    csv_text = "".join(file.read_text() for file in Path(folder("csv")).glob("*.csv"))
    assert csv_text == 'g,Title,"",Good data.,2022-01-01\n'
    assert rows(Quarantine(spark, folder("held")).incomplete()) == [("daily", 2, "20")]
    assert loads.load_daily(
        responses, None, folder("csv"), folder("held")
    ) == LoadReport(3, 1, 1)
    assert values(read_csv_folder(spark, folder("csv")), "doi") == ["e", "f", "g", "g"]


def test_csv_round_trip_preserves_arbitrary_text_with_both_readers(spark, folder):
    rng = random.Random(1)

    def random_text():
        return "".join(rng.choices("a \"\\,\n\r\t#'é\x00🌍", k=rng.randint(0, 5)))

    random_works = [
        work(random_text(), random_text(), title=random_text(), authors=random_text())
        for _ in range(2000)
    ]
    works = normalize_work_columns(
        store(
            spark,
            *random_works,
            work(abstract='long "text"\n' * 100_000),
            work("", created=None),
        )
    )
    append_csv(works, folder("csv"), files=1)

    (file,) = Path(folder("csv")).glob("*.csv")
    batches_df = make_df(
        spark,
        schemas.TABLES["csv_batches"],
        [(file.name, None, file.read_bytes().decode())],
    )
    assert collect_multiset(
        normalize_work_columns(read_csv_folder(spark, folder("csv")))
    ) == collect_multiset(works)
    assert collect_multiset(
        normalize_work_columns(parse_csv_bodies(batches_df))
    ) == collect_multiset(works)


def test_mixed_format_folder_reads_as_one_table(spark, folder):
    mixed_dir = write_folder(
        folder("in"),
        {"day 1+.csv": b'a,, Solo,"a \\"q\\",\nb",2022-01-01\nx,y,z\na,b,c,d,e,\n'},
    )
    write_parquet_file(
        f"{mixed_dir}/old 1.parquet",
        schemas.WORK_AS_TEXT,
        [("a", None, " Solo", 'a "q",\nb', "2022-01-01")],
    )

    imported_df = loads.import_mixed_folder(
        spark, mixed_dir, folder("out"), folder("held")
    )
    common_fields = (None, "a", "", " Solo", 'a "q",\nb', parse_date("2022-01-01"))
    assert sorted(rows(imported_df)) == [
        ("csv", "day 1+.csv", *common_fields),
        ("parquet", "old 1.parquet", *common_fields),
    ]
    assert values(Quarantine(spark, folder("held")).rejects(), "content") == [
        "a,b,c,d,e,",
        "x,y,z",
    ]
    assert collect_multiset(union_feeds(spark, mixed_dir)) == collect_multiset(
        imported_df
    )
    assert collect_multiset(
        normalize_work_columns(read_store(spark, mixed_dir))
    ) == collect_multiset(normalize_work_columns(read_store(spark, folder("out"))))
    assert read_store(spark, mixed_dir).count() == 2


def test_each_layout_is_read_once_before_and_after_in_place_compaction(spark, folder):
    shared_dir = folder("shared by all")
    quarantine_dir = folder("held")
    compact_store(store(spark, work("copied")), shared_dir)
    dump_dir = write_folder(
        folder("in"), {"a.json": dump("dumped"), "none.json": dump()}
    )
    backfill_responses = [
        make_response(1, 1, "*", page([item("twice", "old")]), updated="2022-03-01")
    ]
    daily_responses = [
        make_response(1, 1, 0, page([item("twice", "revised")]), updated="2024-07-01")
    ]
    loads.load_dump_folder(spark, dump_dir, shared_dir, quarantine_dir)
    loads.load_backfill(
        make_df(spark, schemas.CURSOR_RESPONSES, backfill_responses),
        "2022-01-01",
        None,
        shared_dir,
        quarantine_dir,
    )
    loads.load_daily(
        make_df(spark, schemas.OFFSET_RESPONSES, daily_responses),
        None,
        shared_dir,
        quarantine_dir,
    )

    expected = [
        ("copied", None),
        ("dumped", None),
        ("twice", parse_date("2022-03-01")),
        ("twice", parse_date("2024-07-01")),
    ]
    assert collect_multiset(
        union_feeds(spark, shared_dir), "doi", "update_date"
    ) == Counter(expected)
    assert collect_multiset(
        loads.import_mixed_folder(spark, shared_dir, folder("out"), quarantine_dir),
        "doi",
        "update_date",
    ) == Counter(expected)
    for late_doi in ("late", "later"):
        assert collect_multiset(
            read_store(spark, shared_dir), "doi", "update_date"
        ) == Counter(expected)
        compact_folder(spark, shared_dir, shared_dir)
        assert collect_multiset(
            read_store(spark, shared_dir), "doi", "update_date"
        ) == Counter(expected)
        append_parquet(store(spark, work(late_doi)), shared_dir)
        expected.append((late_doi, None))
    assert (
        filter_created(
            read_store(spark, shared_dir), "2022-01-01", "2022-01-01"
        ).count()
        == 6
    )
    assert rows(
        read_store(spark, shared_dir, latest_only=True).where("doi = 'twice'"),
        "abstract",
    ) == [("revised",)]


def test_mixed_folder_keeps_date_pushdown_and_reports_malformed_csv(
    spark, folder, caplog
):
    mixed_dir = write_folder(folder("in"), {"1.csv": b"a,,,,2022-01-01\nx,y,z\n"})
    append_parquet(store(spark, work("b"), work("c", created="2023-01-01")), mixed_dir)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        filtered_df = filter_created(
            read_store(spark, mixed_dir), "2022-01-01", "2022-12-31"
        )
        (scan,) = (
            line
            for line in physical_plan(filtered_df).splitlines()
            if "FileScan parquet" in line
        )
    assert "LessThanOrEqual(creation_date,2022-12-31)" in scan and values(
        filtered_df, "doi"
    ) == ["a", "b"]
    assert "1 CSV records do not have five fields" in caplog.text
    for _ in range(2):
        read_store(spark, mixed_dir, quarantine=folder("held"))
    assert values(Quarantine(spark, folder("held")).rejects(), "content") == ["x,y,z"]


def test_malformed_record_check_skips_csv_files_written_by_current_run(spark, folder):
    # The records with too few fields are synthetic.
    existing_batches = [
        ("1.csv", parse_date("2024-06-01"), "e,,,,\n,,,,\n,,,,\nx,y,z\n"),
        ("2.csv", None, ""),
    ]
    data_dir = write_data_folder(
        folder("data"),
        {"csv_batches": existing_batches, "offset_pages": OFFSET_RESPONSES * 2},
    )
    expected = Counter([("", 1), ("", 1), ("e", 2), ("f", 1), ("g", 1)])

    def read_malformed_records():
        rejects_df = Quarantine(spark, f"{folder('out')}/quarantine").rejects()
        return values(rejects_df.where("reason = 'wrong_field_count'"), "content")

    with mock.patch(
        "papertone.sources.store.report_malformed", wraps=report_malformed
    ) as report_spy:
        assert (
            collect_multiset(
                feeds_to_shared_folder(spark, data_dir, output=folder("out")),
                "doi",
                "n_deliveries",
            )
            == expected
        )
    assert read_malformed_records() == ["x,y,z"]
    assert values(report_spy.call_args.args[0].fillna(""), "doi") == ["", "", "e", "x"]

    write_folder(
        f"{folder('out')}/works", {"2024-07-01_feeds-daily_part-9.csv": b"cut,off\n"}
    )
    assert (
        collect_multiset(
            feeds_to_shared_folder(spark, data_dir, output=folder("out")),
            "doi",
            "n_deliveries",
        )
        == expected
    )
    assert read_malformed_records() == ["cut,off", "x,y,z"]


def test_load_writes_well_formed_csv_and_its_files_can_be_pruned(spark, folder):
    rng = random.Random(2)

    def random_text():
        return rng.choice(
            [
                None,
                *["".join(rng.choices('a "\\,\n\r\t#\x00\ufeff', k=rng.randint(0, 4)))]
                * 9,
            ]
        )

    update_dates = [None, *(f"2024-07-{n:02}" for n in range(1, 30))]
    works = [
        work(
            random_text(),
            random_text(),
            random_text(),
            rng.choice(update_dates),
            random_text(),
            random_text(),
        )
        for _ in range(5000)
    ]
    append_csv(store(spark, *works, (None,) * 7), folder("csv"), "own-daily")
    records = read_csv_folder(spark, folder("csv"))
    assert [
        record.malformed for record in records.where(~is_from_load("daily")).collect()
    ] == [None] * 5001
    assert records.where(~is_from_load("own-daily")).rdd.getNumPartitions() == 0


def test_dump_load_includes_files_spark_treats_as_hidden(spark, folder):
    contents = {
        "_u.json": dump("u"),
        ".v.json": dump("v"),
        "_cut.json": b"{",
        "folder.json/w.json": dump("skipped"),
    }
    source_dir = write_folder(folder("in"), contents)
    assert loads.load_dump_folder(
        spark, source_dir, folder("out"), folder("held")
    ) == LoadReport(2, 1)
    assert sorted(rows(read_store(spark, folder("out")), "source_file", "doi")) == [
        (".v", "v"),
        ("_u", "u"),
    ]


def test_csv_round_trip_preserves_leading_bom_in_doi(spark, folder):
    assert append_csv(store(spark, work("\ufeffa"), work("b")), folder("csv")) == 2
    assert values(read_csv_folder(spark, folder("csv")), "doi") == ["b", "\ufeffa"]


def test_restart_appends_each_feed_exactly_once(spark, folder):
    feeds = (
        make_df(spark, schemas.FILES, [("1.json", dump("h").decode())]),
        make_df(spark, schemas.CURSOR_RESPONSES, CURSOR_RESPONSES),
        make_df(spark, schemas.OFFSET_RESPONSES, OFFSET_RESPONSES),
    )
    with fail_on_call(loads, "append_parquet", 2), pytest.raises(Stop):
        loads.load_all_feeds(*feeds, folder("store"), folder("held"), "september")
    reports = loads.load_all_feeds(*feeds, folder("store"), folder("held"), "september")

    assert sum(report.records_added > 0 for report in reports.values()) == 1
    assert values(read_store(spark, folder("store")), "doi") == list("abcdefgh")
    assert Quarantine(spark, folder("held")).rejects().count() == 3


@pytest.fixture
def backfill(spark, folder):
    return ResumableBackfill(spark, folder("store"), folder("journal"), folder("held"))


def make_checked_responses(spark, responses):
    return loads.parse_and_stage_responses(
        make_df(spark, schemas.CURSOR_RESPONSES, responses)
    )


def test_backfill_resumes_from_saved_cursors(spark, backfill):
    responses = make_checked_responses(spark, CURSOR_RESPONSES)
    added_counts = [
        backfill.run(responses, until).records_added
        for until in ("2024-08-01 00:00:00", None, None)
    ]
    assert added_counts == [2, 2, 0]
    assert values(read_store(spark, backfill.store), "doi") == ["a", "b", "c", "d"]

    # Resuming needs only the saved cursor, so earlier pages can be absent from the input.
    backfill.run(
        make_checked_responses(
            spark,
            [
                make_response(9, 2, "lost", page(["found"], "past the gap")),
                CURSOR_RESPONSES[-1],
            ],
        )
    )
    assert values(read_store(spark, backfill.store), "doi") == [
        "a",
        "b",
        "c",
        "d",
        "found",
        "unreached",
    ]


@pytest.mark.parametrize("marker", [1, 2, 4])
def test_backfill_recovers_from_interruption_between_writes(spark, backfill, marker):
    responses = make_checked_responses(spark, CURSOR_RESPONSES)
    with fail_on_call(files, "touch", marker), pytest.raises(Stop):
        backfill.run(responses, until="2024-08-01 00:00:00")
    backfill.run(responses)
    assert values(read_store(spark, backfill.store), "doi") == ["a", "b", "c", "d"]


def test_backfill_recovery_fails_when_pending_pages_are_missing(spark, backfill):
    with fail_on_call(loads, "append_parquet", 1), pytest.raises(Stop):
        backfill.run(make_checked_responses(spark, CURSOR_RESPONSES))
    with pytest.raises(ValueError, match="not in the input"):
        backfill.run(make_checked_responses(spark, CURSOR_RESPONSES[-1:]))
