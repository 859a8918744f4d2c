"""Detect licenses by the digest of their canonical form, using only built-in Spark SQL functions.

Copies of a license differ in case, wrapping, punctuation, bullets, copyright lines and spelling. Canonicalization
removes these differences, so a single hash join finds every copy. Any change to the wording itself prevents a match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papertone.functions.columns import evaluate_once, source_file_name, null_to_empty
from papertone.llm.frames import document_key
from papertone.llm.license_texts import (
    CATEGORIES,
    LICENSES,
    iter_license_aliases,
    iter_license_texts,
    build_notice_prefixes,
)
from papertone.operators.lookups import SkewedRows
from papertone.storage.scratch import staged

KNOWN_TEXTS_SCHEMA = "license string, category string, text string"

# Maps spelling variants (as lowercase stems) and symbols to their canonical equivalents.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancell": "cancel",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "modell": "model",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
    "©": "(c)",
}

# Match leading comment markers or other punctuation, and lettered or numbered list markers.
LINE_START = r"(?md)^[^\p{L}\p{N}\n]*+"
BULLET = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t]+\p{L})"

# Matches a copyright line and an optional trailing "all rights reserved". Does not match a license sentence that
# just happens to wrap before the word "copyright".
COPYRIGHT_LINE = (
    r"(?:copyright[ \t:]*+(?:\(c\)|\d{4}|[\[<{])|(?<=\()c\)[ \t]*+(?:copyright[ \t]*+)?\d{4}).*"
    r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved\b)?"
)

NON_ALPHANUMERIC = r"[^a-z\n\p{L}\p{N}]+"
BLANK_LINE = r"\n[ \t]*+\n"


def _normalize_text(text: Column | str) -> Column:
    """Lowercase the text, normalize spelling and line endings, and strip copyright lines and bullets."""
    lowercased = F.replace(F.lower(null_to_empty(text)), F.lit("\r\n"), F.lit("\n"))
    normalized = reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        lowercased,
    )
    return F.regexp_replace(
        normalized, f"{LINE_START}(?:{COPYRIGHT_LINE}|{BULLET})", ""
    )


def _canonical_paragraphs(text: Column | str) -> Column:
    """Split the text into canonicalized paragraphs, preserving the newlines within each."""
    return F.transform(
        F.split(_normalize_text(text), BLANK_LINE),
        lambda paragraph: F.regexp_replace(paragraph, NON_ALPHANUMERIC, ""),
    )


def _remove_newlines(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"))


def canonicalize_text(text: Column | str) -> Column:
    """Reduce the text to normalized letters and digits, removing variation between copies of a license."""
    return _remove_newlines(F.concat_ws("", _canonical_paragraphs(text)))


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in short licenses, standard headers and one-sentence notices without reading any files."""
    aliases = spark.createDataFrame(list(iter_license_aliases()), KNOWN_TEXTS_SCHEMA)
    notices = aliases.withColumn("opening", F.explode(F.lit(build_notice_prefixes())))
    notices = notices.select(
        "license", "category", F.concat_ws(" ", "opening", "text").alias("text")
    )
    return spark.createDataFrame(list(iter_license_texts()), KNOWN_TEXTS_SCHEMA).union(
        notices
    )


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read reference texts from a folder with one file per license, named by license ID as in the SPDX list."""
    license_id = F.regexp_replace(source_file_name(), r"\.txt$", "")
    category_map = F.create_map(
        *(
            F.lit(item)
            for name, (category, _) in LICENSES.items()
            for item in (name, category)
        )
    )
    category = F.try_element_at(
        category_map, F.regexp_replace(license_id, "-(only|or-later)$", "")
    )
    texts = spark.read.text(folder, wholetext=True)
    return texts.select(license_id, category, "value").toDF(
        "license", "category", "text"
    )


def compute_license_digests(known_licenses: DataFrame) -> DataFrame:
    """Return `(digest, license, strictness, size)`, deduplicated by digest, keeping the license that sorts first."""
    canonicalized = known_licenses.where(F.col("license").isNotNull()).withColumn(
        "form", evaluate_once(canonicalize_text("text"))
    )
    category = F.when(F.col("category").isin(*CATEGORIES), F.col("category")).otherwise(
        "unclassified"
    )
    strictness = (
        F.array_position(F.lit(list(CATEGORIES)), category)
        .cast("int")
        .alias("strictness")
    )
    entry = F.min(
        F.struct("license", strictness, F.octet_length("form").alias("size"))
    ).alias("entry")
    digests = (
        canonicalized.where(F.col("form") != "")
        .groupBy(F.sha2("form", 256).alias("digest"))
        .agg(entry)
    )
    return digests.select("digest", "entry.*")


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Match `(doc_id, text)` documents against `(license, category, text)` references (the built-in set by default).

    Matches the full text, as well as each complete paragraph and line to detect notices. Returns `doc_id`, the
    text's `canonical_digest`, the `license` matching the full text (or null), all matched `licenses` sorted by
    name, and their most restrictive `category` (or null).

    Null text is treated as empty and matches nothing; null IDs are preserved. Rows are deduplicated by ID and text.
    Other columns are ignored, and empty input produces empty output.
    """
    digests = staged(
        compute_license_digests(
            load_builtin_licenses(docs.sparkSession)
            if known_licenses is None
            else known_licenses
        )
    )
    size_buckets = [
        bucket
        for (bucket,) in digests.select(F.col("size") % 4096).distinct().collect()
    ]
    canonical_docs = docs.select(
        "doc_id",
        document_key("text").alias("key"),
        evaluate_once(_canonical_paragraphs("text")).alias("parts"),
    )
    lines = F.concat_ws("\n", "parts")
    canonical_forms = F.concat(
        F.array(_remove_newlines(lines)),
        F.transform("parts", _remove_newlines),
        F.split(lines, "\n"),
    )
    segments = canonical_docs.select(
        "doc_id", "key", F.posexplode(canonical_forms).alias("pos", "form")
    )
    # Only hash paragraphs and lines whose size matches a known text. Comparing modulo 4096 keeps the IN list bounded.
    is_full_text = F.col("pos") == 0
    segments = segments.where(
        is_full_text | (F.octet_length("form") % 4096).isin(size_buckets)
    )
    hashed = segments.select(
        "doc_id", "key", "pos", F.sha2("form", 256).alias("digest")
    )
    matches = (
        SkewedRows(hashed, "digest")
        .join(digests, "left")
        .where(is_full_text | F.col("license").isNotNull())
    )
    return (
        matches.groupBy("doc_id", "key")
        .agg(
            F.max(F.when(is_full_text, F.col("digest"))).alias("canonical_digest"),
            F.max(F.when(is_full_text, F.col("license"))).alias("license"),
            F.array_sort(F.collect_set("license")).alias("licenses"),
            F.get(F.lit(list(CATEGORIES)), F.max("strictness") - 1).alias("category"),
        )
        .drop("key")
    )
