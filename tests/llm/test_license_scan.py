"""Tests that license detection ignores formatting but rejects changed wording. All copyright holders are fictional."""

import hashlib
import textwrap

from papertone.llm.license_scan import (
    load_builtin_licenses,
    read_licenses,
    scan_licenses,
)
from papertone.llm.license_texts import ALL_RIGHTS_RESERVED, FULL_TEXTS, HEADERS, MIT
from papertone.storage import sizes
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_documents,
    make_edge_case_documents,
    generate_prose,
)


def run_license_scan(spark, texts, licenses_df=None):
    result_df = scan_licenses(
        documents(spark, make_documents(texts)), licenses_df
    ).orderBy("doc_id")
    return [
        tuple(row)
        for row in result_df.select("license", "licenses", "category").collect()
    ]


def format_as_comment(text, width):
    return textwrap.indent(
        "\n".join(textwrap.fill(line, width) for line in text.split("\n")), " * "
    )


def test_detects_every_builtin_license_in_comments_at_any_wrap_width(spark):
    license_texts = FULL_TEXTS | HEADERS
    cases = [
        (name, format_as_comment(text, width))
        for name, text in license_texts.items()
        for width in range(47, 100)
    ]
    assert [
        license_id
        for license_id, *_ in run_license_scan(spark, [text for _, text in cases])
    ] == [name for name, _ in cases]


def test_ignores_case_punctuation_copyright_lines_bullets_and_spelling_variants(spark):
    bsd = FULL_TEXTS["BSD-3-Clause"]
    variants = {
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019-2024 Some One\r\n© 2020 Another\r\n{MIT}": "MIT",
        MIT.upper()
        .replace('"', "“")
        .replace("SUBLICENSE", "sub-licence")
        .replace(" AND ", " & "): "MIT",
        "Copyright <YEAR> <OWNER>\nAll rights reserved.\n"
        + bsd.replace("HOLDER", "OWNER"): "BSD-3-Clause",
        bsd.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("3. ", "iii) "): "BSD-3-Clause",
        HEADERS["Apache-2.0"].replace("http:", "https:"): "Apache-2.0",
        MIT.replace("sublicense, ", ""): None,
        MIT + "The Software shall be used for good.": None,
        MIT.replace("without restriction", "with restriction"): None,
    }
    assert [license_id for license_id, *_ in run_license_scan(spark, variants)] == list(
        variants.values()
    )


def test_detects_notices_in_lines_and_paragraphs_but_not_inside_sentences(spark):
    body = generate_prose(0, 100)
    texts = [
        f"{body}\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0.",
        f"{body}\n\n{format_as_comment(HEADERS['GPL-3.0'].strip(), 70)}\n \n{body}",
        f"// SPDX-License-Identifier: MPL-2.0\n{body}\nAll rights reserved.",
        f"{body} It is not licensed under the MIT License.",
    ]
    assert run_license_scan(spark, texts) == [
        (None, ["CC-BY-NC-4.0", "MIT"], "restricted"),
        (None, ["GPL-3.0"], "copyleft"),
        (None, [ALL_RIGHTS_RESERVED, "MPL-2.0"], "proprietary"),
        (None, [], None),
    ]


def test_detects_custom_licenses_from_folder_when_too_large_to_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 0)
    (tmp_path / "Own-1.0.txt").write_text(generate_prose(1, 300))
    (tmp_path / "GPL-2.0-only.txt").write_text(generate_prose(2, 3000))
    licenses_df = load_builtin_licenses(spark).union(
        read_licenses(spark, str(tmp_path))
    )
    assert run_license_scan(
        spark,
        [generate_prose(1, 300).upper(), generate_prose(2, 3000), MIT],
        licenses_df,
    ) == [
        ("Own-1.0", ["Own-1.0"], "unclassified"),
        ("GPL-2.0-only", ["GPL-2.0-only"], "copyleft"),
        ("MIT", ["MIT"], "permissive"),
    ]


def test_edge_case_rows_have_digest_and_no_license(spark):
    result_rows = scan_licenses(documents(spark, make_edge_case_documents())).collect()
    expected_ids = [
        doc_id for doc_id, _ in {row[:2] for row in make_edge_case_documents()}
    ]
    assert to_multiset(
        (row.doc_id, row.license, row.category) for row in result_rows
    ) == to_multiset((i, None, None) for i in expected_ids)
    digests = {row.doc_id: row.canonical_digest for row in result_rows}
    assert digests[100] == digests[101] == hashlib.sha256(b"").hexdigest()
    assert digests[105] == digests[106] == hashlib.sha256(b"twowords").hexdigest()
    assert scan_licenses(documents(spark, [])).count() == 0
