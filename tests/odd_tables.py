"""Synthetic test tables with far more edge cases and malformed values than the sample datasets."""

import json
import random
from datetime import datetime

from papertone import schemas
from tests.helpers import WEIGHTS, parse_date, make_response, write_parquet_file

WORDS = (
    "climate CLIMATE Climate-change change changes microclimate neural network energy vaccine good great bad poor "
    'plain the of café café 気候 𝔞climate ｚ 𝔞 ½ H2O don\'t <i>ice</I> &amp; &#8217; a<b "q" \\ , \n \r 🌍'
).split(" ")
DATES = [
    None,
    "",
    "2022-02-30",
    "0000-01-01",
    "2022-1-5",
    " 2022-03-15",
    "2022-03-15\n",
    "1970-01-01",
    "2099-12-31",
]
DATES += 2 * [
    "2021-06-30",
    "2021-07-01",
    "2022-03-15",
    "2022-03-15",
    "2023-03-01",
    "2023-12-31",
    "2024-01-01",
]
HARVEST_DAYS = [
    None,
    "2021-07-01",
    "2023-06-30",
    "2023-07-01",
    "2023-12-31",
    "2024-01-01",
    "2024-07-15",
]
DOIS = [
    None,
    "",
    "no-slash",
    "/x",
    "10.1/A",
    "10.1/a ",
    *["10.1/hot"] * 15,
    *(f"10.{n % 3}/{n}/x" for n in range(30)),
]
NAMES = [None, "", " ", "Ana", "ana ", "Bo", "Li", "Jr.", "Ruiz, Jr.", "Émile"]
MARKUP = [
    "<jats:p>{}</jats:p>",
    "<jats:title>Abstract</jats:title><jats:p>{0}</jats:p>\n<jats:p> {0} </jats:p>",
    '<jats:p id="a">{}</jats:p>',
    "<jats:p><jats:p>{}</jats:p></jats:p><jats:p>open",
    "</ja<jats:b>ts:p>{}<JATS:p> <jats:never closed",
    " \x1f {} \xa0\x85\n",
]
TIMESTAMP_TEMPLATES = [
    "{}",
    "{}T10:00:00Z",
    "{}T23:30:00-05:00",
    "{}T00:15:00.250+09:00",
    "{}T25:00:00Z",
    "on {} ok",
    "2021",
    "",
]
DATE_PARTS = [
    None,
    [],
    [[]],
    [[None]],
    [[2022, 3]],
    [[0, 1, 1]],
    [[2022, 2, 30]],
    [[10000, 1, 1]],
    [[2022, -3, 1]],
    [None],
]
DATE_PARTS += 4 * [[[2022, 3, 15]], [[2024, 2, 29, 7], [2025, 1, 1]]]
INVALID_JSON_BODIES = [
    "",
    " ",
    "<html>busy</html>",
    '{"message": {"items": [{"DOI": "cut',
    "{'message': {}}",
    "{} x",
    "{}{}",
]
EMPTY_PAGES = [
    "{}",
    '{"message": null}',
    '{"message": {}}',
    '{"message": {"items": null}}',
    "[]",
    "7",
    "null",
]


class EdgeCaseTableGenerator:
    """Generates random edge-case tables reproducibly from a seed."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def some(self, factory, max_count):
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def text(self):
        phrase = self.pick(["", "neural network", "climate change", "climate"])
        return self.pick(
            [
                None,
                "",
                "?!",
                *[" ".join([*self.some(lambda: self.pick(WORDS), 25), phrase])] * 9,
            ]
        )

    def author(self):
        return self.pick(
            [None, *[{"given": self.pick(NAMES), "family": self.pick(NAMES)}] * 9]
        )

    def record(self):
        timestamp = self.pick(TIMESTAMP_TEMPLATES).format(
            self.pick(["2022-03-15", "2021-07-01", "2022-02-30"])
        )
        created = {
            "date_time": self.pick([None, timestamp, timestamp, timestamp]),
            "date_parts": self.pick(DATE_PARTS),
        }
        return {
            "doi": self.pick(DOIS),
            "title": self.pick([None, self.some(self.text, 2)]),
            "author": self.pick([None, self.some(self.author, 3)]),
            "abstract": self.pick(
                [None, "", *[self.pick(MARKUP).format(self.text())] * 6]
            ),
            "created": self.pick([None, *[created] * 6]),
        }

    def item(self):
        record = self.record()
        record["DOI"] = record.pop("doi")
        record["created"] = record["created"] and {
            k.replace("_", "-"): v for k, v in record["created"].items()
        }
        record |= self.pick(
            [{}, {"doi": "lower case"}, {"relation": {"DOI": "nested"}, "score": None}]
        )
        return self.pick(
            [
                {},
                *[
                    {
                        key: value
                        for key, value in record.items()
                        if self.random.random() < 0.95
                    }
                ]
                * 19,
            ]
        )

    def stored_works(self):
        def make_work():
            authors = self.pick(
                [None, *[", ".join(self.some(lambda: self.pick(NAMES[1:]), 4))] * 5]
            )
            doi = self.pick([self.pick(DOIS), f"10.9/{self.random.randrange(150)}"])
            load_metadata = (
                parse_date(self.pick(HARVEST_DAYS)),
                f"batch-{self.random.randrange(5)}",
            )
            return (
                doi,
                self.pick([None, "", "Neural", "Climate"]),
                authors,
                self.text(),
                self.pick(DATES),
                *load_metadata,
            )

        works = [make_work() for _ in range(400)]
        return (
            works
            + works[:20]
            + [
                (*work[:5], parse_date(self.pick(HARVEST_DAYS)), "again")
                for work in works[:60]
            ]
        )

    def dump_files(self):
        names = [
            "a.json",
            "007.json",
            "7.json",
            ".json",
            "a.json.json",
            "é 気=%2F*[x].json",
            "_x.json",
            "b.JSON",
        ]
        names += [
            "old/a.json",
            "a.json.bak",
            f"{'long' * 70}.json",
            *(f"{n}.json" for n in range(10, 25)),
        ]
        edge_cases = [
            *INVALID_JSON_BODIES,
            "{}",
            '{"items": null}',
            '{"items": []}',
            '{"items": []}',
            '[{"items": [{"DOI": "x"}]}]',
        ]

        def make_valid_body():
            return json.dumps(
                {"items": self.some(self.item, 6)}, indent=self.pick([None, 2])
            )

        return [
            (
                name,
                self.pick(
                    [self.pick(edge_cases), make_valid_body(), make_valid_body()]
                ),
            )
            for name in names
            if self.random.random() < 0.9
        ]

    def responses(self, positions, make_pagination):
        responses = []
        for harvest_id in range(40):
            update_date = self.pick(
                ["2021-06-30", "2024-06-01", "2024-06-05", "2024-08-31", "2024-09-01"]
            )
            for page_index, position in enumerate(positions):
                for _ in range(self.pick([0, 1, 1, 1, 1, 1, 1, 1, 2, 2, 3])):
                    valid_body = json.dumps(
                        {
                            "message": {
                                "items": self.some(self.item, 7),
                                **make_pagination(page_index),
                            }
                        }
                    )
                    failures = [
                        (None, None),
                        (500, valid_body),
                        (200, None),
                        (200, self.pick(INVALID_JSON_BODIES + EMPTY_PAGES)),
                    ]
                    status, body = self.pick(
                        [self.pick(failures), *[(200, valid_body)] * 6]
                    )
                    fetched_at = self.pick(
                        [
                            "2024-08-01 00:00",
                            "2024-09-29 02:30",
                            *["2024-07-31 23:59:59.999999"] * 4,
                        ]
                    )
                    responses.append(
                        make_response(
                            len(responses),
                            harvest_id,
                            position,
                            body,
                            status,
                            update_date,
                            fetched_at,
                        )
                    )
        responses += self.random.choices(responses, k=30)
        return self.random.sample(responses, len(responses))

    def cursor_pages(self):
        cursors = ["*", "b", "", "a", "c"]

        def make_pagination(page_index):
            return {
                "next-cursor": self.pick(
                    [
                        None,
                        "gone",
                        *cursors,
                        *cursors[page_index + 1 : page_index + 2] * 14,
                    ]
                )
            }

        return self.responses(cursors, make_pagination)

    def offset_pages(self):
        totals = [
            None,
            None,
            None,
            0,
            20,
            21,
            40,
            45,
            60,
            80,
            100,
            100,
            100,
            5_000_000_000,
            -1,
        ]
        return self.responses(
            [0, 20, 40, 60, 80, 7, -20], lambda _: {"total-results": self.pick(totals)}
        )

    def csv_batches(self):
        def escape_field(value):
            if value == "" or any(char in (value or "") for char in ',"\\\n'):
                return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
            return value or ""

        def make_line():
            fields = [
                self.pick(DOIS),
                self.text(),
                self.pick(NAMES),
                self.text(),
                self.pick(DATES),
                None,
            ]
            return (
                ",".join(map(escape_field, fields[: self.pick([3, 5, 5, 5, 5, 6])]))
                + "\n"
            )

        return [
            (f"{n}.csv", parse_date("2024-06-01"), "".join(self.some(make_line, 8)))
            for n in range(20)
        ]

    def chart_requests(self):
        keywords = [
            None,
            "",
            "?!",
            " CLIMATE ",
            "climate",
            "Climate-change",
            "clim.*",
            "of the",
            "気候",
            "unheard",
        ]
        starts = [*DATES[:7], *["2021-07-01"] * 12, "2023-12-31"]
        ends = [*DATES[:3], *["2023-03-01"] * 12]
        flags = [None, 1, 2, *[0] * 12]
        return [
            (n, datetime(2024, 9, 1), *map(self.pick, (flags, keywords, starts, ends)))
            for n in range(60)
        ]

    def tables(self):
        feeds = ["dump", "backfill", "backfill", "daily", "daily", "unheard of"]
        landed_records = [
            {
                "record_id": n,
                "feed": self.pick(feeds),
                "update_date": parse_date(self.pick(HARVEST_DAYS)),
                **self.record(),
            }
            for n in range(250)
        ]
        return {
            "stored_works": self.stored_works(),
            "landed_records": landed_records,
            "dump_files": self.dump_files(),
            "dump_reissues": self.dump_files(),
            "cursor_pages": self.cursor_pages(),
            "offset_pages": self.offset_pages(),
            "csv_batches": self.csv_batches(),
            "sentiment_labels": [
                (f"10.9/{n // 2}", self.pick([None, 1, 1, -1])) for n in range(320)
            ],
            "lexicon": [*WEIGHTS.items(), ("", 4), ("the", 1), ("気候", -5)],
            "stop_words": [("the",), ("the",), ("of",), ("don't",), ("",)],
            "chart_requests": self.chart_requests(),
        }


def write_data_folder(folder, tables):
    """Write every table to the folder as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in schemas.TABLES.items():
        write_parquet_file(f"{folder}/{name}.parquet", schema, tables.get(name, []))
    return str(folder)
