"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es or nt ea ti st ing ou".split(),
    "de": "en er ch ge ein ie te be ung sch st au ver lich keit zu ä ö ü ß".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key row node salt n_rows component size content score predicted ids blob path findings position queue "
    "bucket draw kept found language group first load tile payload digest own_key"
).split()


def generate_prose(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate synthetic sentences from the given language's syllables."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        words.append(word + rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 2, 1])[0])
    return "".join(words).strip()


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a near-duplicate of `text` with randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "word",
    "Two words",
    "two WORDS",
    "  spaces   before,between\tand after  \n",
    "line\nline\n\nline\n \n \nline\r\nLine",
    "a b c a b c a b d",
    "É é ß İ ΟΔΟΣ é ́x 日本語のテキスト 😀 𝔘   x  　y \x00 \x1c \x85 z",
    "it's we'll 'd 12345 3.14 #*$%&|<> <s> </s> <|endoftext|>  <|endoftext|> ▁a ▁ b▁",
    "x" * 5000,
    " " * 700 + "end",
    generate_prose(1, 1500).replace(" ", "").replace("\n", ""),
    generate_prose(2, 120_000),
]


def make_edge_case_documents() -> list[tuple]:
    """Build rows covering nulls in every column, empty and very long texts, a duplicate row and a duplicate ID."""
    rows = [
        (100 + i, text, "en", f"source{i % 2}")
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        (None, generate_prose(3, 80), "en", "source0"),
        (None, generate_prose(4, 80), None, None),
        (None, None, None, None),
        (-5, generate_prose(5, 80, "de"), "de", ""),
        *[(7, generate_prose(6, 80), "en", "source1")] * 2,
        (8, generate_prose(7, 80), "en", "source0"),
        (8, generate_prose(8, 80), "en", "source0"),
        (2**63 - 1, generate_prose(8, 80), "en", "source0"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame that also includes `CLASHING_COLUMNS`."""
    return with_clashing_columns(
        spark.createDataFrame(
            spark.sparkContext.parallelize(list(rows), n_partitions), DOCUMENTS_SCHEMA
        )
    )


def make_documents(texts: Iterable[str | None], lang: str = "en") -> list[tuple]:
    """Build document rows with sequential IDs and a single language and source."""
    return [(doc_id, text, lang, "source") for doc_id, text in enumerate(texts)]


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def connected_component_ids(
    ids: list[int | None], adjacency: list[set[int]]
) -> list[int | None]:
    """Return the smallest ID in each row's connected component."""
    component_ids: dict[int, int | None] = {}
    for start in range(len(ids)):
        if start not in component_ids:
            visited, stack = {start}, [start]
            while stack:
                unvisited = adjacency[stack.pop()] - visited
                visited |= unvisited
                stack += unvisited
            component_ids |= dict.fromkeys(
                visited,
                min(
                    (ids[node] for node in visited if ids[node] is not None),
                    default=None,
                ),
            )
    return [component_ids[node] for node in range(len(ids))]
