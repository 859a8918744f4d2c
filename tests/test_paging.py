"""Tests comparing distributed cursor and offset pagination with a sequential, page-by-page traversal."""

import random

import pytest

from papertone import schemas
from papertone.operators import cursor_chains, offset_runs
from papertone.sources.pages import DOI_ONLY_SCHEMA
from papertone.storage.scratch import staged
from tests.helpers import make_df, page, make_response, rows


@pytest.mark.parametrize("pages_per_task", [50_000, 6])
def test_cursor_chains_match_sequential_traversal(spark, monkeypatch, pages_per_task):
    monkeypatch.setattr(cursor_chains, "MAX_PAGES_PER_TASK", pages_per_task)
    rng, links = random.Random(2), {}
    for harvest_id in range(40):
        cursors = ["*", *map(str, range(rng.randint(0, 12)))]
        for cursor, next_cursor in zip(cursors, [*cursors[1:], None]):
            links[harvest_id, cursor] = rng.choice(
                [*[next_cursor] * 8, rng.choice(cursors), "gone"]
            )
    cyclic_chain = ["*", *map(str, range(100))]
    links |= {
        (99, cursor): next_cursor
        for cursor, next_cursor in zip(cyclic_chain, [*cyclic_chain[1:], "40"])
    }
    links |= {(99, f"stray {n}"): "7" for n in range(50)}

    expected = {}
    for harvest_id in {harvest_id for harvest_id, _ in links}:
        cursor, page_no = "*", 1
        while (harvest_id, cursor) in links and (harvest_id, cursor) not in expected:
            expected[harvest_id, cursor] = page_no
            cursor, page_no = links[harvest_id, cursor], page_no + 1

    shuffled_keys = rng.sample(list(links), len(links))
    responses = [
        make_response(n, *page_key, page(["a"], links[page_key]))
        for n, page_key in enumerate(shuffled_keys)
    ]
    parsed_df = staged(
        DOI_ONLY_SCHEMA(make_df(spark, schemas.CURSOR_RESPONSES, responses))
    )
    visited_df = cursor_chains.follow_cursors(cursor_chains.cursor_links(parsed_df))
    actual = rows(visited_df, "harvest_id", "page_cursor", "page_no")
    assert sorted(actual) == sorted(
        (*page_key, page_no) for page_key, page_no in expected.items()
    )


@pytest.mark.parametrize("offsets_per_block", [20_000, 70, 20])
def test_offset_runs_match_sequential_traversal_for_any_block_size(
    spark, monkeypatch, offsets_per_block
):
    monkeypatch.setattr(offset_runs, "OFFSETS_PER_BLOCK", offsets_per_block)
    rng = random.Random(3)
    totals = {
        (run_id, offset): rng.choice(
            [None] * (run_id % 4) + [offset + rng.randint(-10, 250)]
        )
        for run_id in range(300)
        for offset in [*range(-20, 400, 20), 7]
        if rng.random() < 0.95
    }

    expected_pages, expected_complete = [], {}
    for run_id in range(300):
        offset, total = 0, 1
        while offset < total and (run_id, offset) in totals:
            expected_pages.append((run_id, offset))
            offset, total = offset + 20, (
                total if totals[run_id, offset] is None else totals[run_id, offset]
            )
        expected_complete[run_id] = offset >= total

    responses = [
        make_response(n, *page_key, page([], total=total))
        for n, (page_key, total) in enumerate(totals.items())
    ]
    parsed_df = staged(
        DOI_ONLY_SCHEMA(make_df(spark, schemas.OFFSET_RESPONSES, responses))
    )
    extents = staged(offset_runs.run_extents(parsed_df))
    assert dict(rows(extents, "run_id", "complete")) == expected_complete
    assert (
        sorted(
            rows(
                offset_runs.visited_offsets(parsed_df, extents), "run_id", "page_offset"
            )
        )
        == expected_pages
    )
