import pytest

from logloom.llm.license_notices import NOTICES
from logloom.llm.licenses import bands_needed, scan_licenses
from logloom.llm.queries import document_licenses
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    replace_random_words,
    read_table_rows,
    tokenize_words,
)


def trigrams(text):
    words = tokenize_words(text)
    return set(zip(words, words[1:], words[2:]))


def test_detects_correct_license_for_each_notice_at_varying_offsets(spark):
    cases = [
        (name, text, offset)
        for name, texts in NOTICES.items()
        for text in texts
        for offset in range(0, 140, 9)
    ]
    texts = [
        f"{generate_text(1, offset)}\n{text.upper()}\n{generate_text(2, doc_id % 50)}"
        for doc_id, (_, text, offset) in enumerate(cases)
    ]
    scanned_df = scan_licenses(create_documents_df(spark, enumerate(texts)))
    assert "Exchange" not in get_physical_plan(scanned_df)
    actual = [row.matches for row in scanned_df.orderBy("doc_id").collect()]
    assert actual == [
        [(name, 1.0, offset, len(tokenize_words(text)))] for name, text, offset in cases
    ]


def test_distinguishes_standard_notices_of_related_licenses(spark):
    # Standard license notices with a fictional copyright holder, "Example Works".
    gnu_template = """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU {0}General Public License as published by the Free Software Foundation, either version 3 of the License,
        or (at your option) any later version. See the GNU {0}General Public License for more details."""
    bsd_template = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met:
        {} Redistributions of source code must retain the above copyright notice, this list of conditions and the
        following disclaimer.
        {} Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
        following disclaimer in the documentation and/or other materials provided with the distribution.
        {}
        THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"."""
    clause_suffix = "be used to endorse or promote products derived from this software without specific prior written permission."
    non_endorsement_clause = f"Neither the name of Example Works nor the names of its contributors may {clause_suffix}"
    cases = [
        (gnu_template.format("Affero "), "AGPL-3.0"),
        (gnu_template.format(""), "GPL-3.0"),
        (gnu_template.format("Lesser "), "LGPL-3.0"),
        (bsd_template.format("1.", "2.", ""), "BSD-2-Clause"),
        (bsd_template.format("*", "*", ""), "BSD-2-Clause"),
        (
            bsd_template.format("1.", "2.", f"3. {non_endorsement_clause}"),
            "BSD-3-Clause",
        ),
        (bsd_template.format("*", "*", f"* {non_endorsement_clause}"), "BSD-3-Clause"),
        (
            bsd_template.format(
                "1.", "2.", f"3. The name of the author may not {clause_suffix}"
            ),
            "BSD-3-Clause",
        ),
    ]
    scanned_df = scan_licenses(
        create_documents_df(spark, enumerate(text for text, _ in cases))
    )
    assert [row.licenses for row in scanned_df.orderBy("doc_id").collect()] == [
        [name] for _, name in cases
    ]


def test_modified_notices_match_iff_containment_meets_threshold(spark):
    notices = {f"own-{size}": [generate_text(size, size)] for size in (20, 45, 300)}
    rows = [
        (
            1000 * size + seed,
            f"{generate_text(seed + 1000, 3 * seed)} {replace_random_words(generate_text(size, size), seed, seed * size // 500)} end",
        )
        for size in (20, 45, 300)
        for seed in range(70)
    ]
    containment_scores = [
        (doc_id, name, len(trigrams(text) & trigrams(notice)) / len(trigrams(notice)))
        for doc_id, text in rows
        for name, (notice,) in notices.items()
    ]
    expected = [match for match in containment_scores if match[2] >= 0.8]
    assert 60 < len(expected) < len(rows) - 30
    matches_df = scan_licenses(create_documents_df(spark, rows), notices).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert_same_rows(matches_df.select("doc_id", "license", "containment"), expected)


def test_distant_notice_fragments_do_not_match(spark):
    text = (
        f"under the Apache License {generate_text(1, 300)} Apache License, Version 2.0"
    )
    assert scan_licenses(create_documents_df(spark, [(1, text)])).first().licenses == []


def test_handles_edge_cases_duplicates_and_long_documents(spark):
    multi_license_text = f"All rights reserved. {generate_text(1, 300_000)} Released under the MIT License. All rights reserved."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, multi_license_text),
        (None, multi_license_text),
    ]
    scanned_df = scan_licenses(create_documents_df(spark, rows)).selectExpr(
        "doc_id", "licenses", "size(matches)"
    )
    expected_licenses = ["LicenseRef-All-Rights-Reserved", "MIT"]
    assert_same_rows(
        scanned_df,
        [
            (doc_id, [], 0) if doc_id is not None else (None, expected_licenses, 3)
            for doc_id, _ in rows
        ],
    )
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
    assert (
        scan_licenses(create_documents_df(spark, [(1, "any")]), {"wordless": ["!"]})
        .first()
        .matches
        == []
    )


def test_breaks_ties_by_license_name(spark):
    identical_notices = {"b": ["free for all"], "a": ["free for all"]}
    assert scan_licenses(
        create_documents_df(spark, [(1, "it is free for all")]), identical_notices
    ).first().licenses == ["a"]


@pytest.mark.parametrize("similarity", [0.13, 0.25, 0.9])
def test_band_count_is_minimal_for_target_false_negative_rate(similarity):
    num_bands = bands_needed(similarity, 2, 1e-6)
    assert (
        (1 - similarity**2) ** num_bands
        <= 1e-6
        < (1 - similarity**2) ** (num_bands - 1)
    )


def test_sample_corpus_licenses_match_brute_force(spark, medium_data):
    def find_licenses(text):
        doc_trigrams = trigrams(text)
        return sorted(
            name
            for name, texts in NOTICES.items()
            if any(trigrams(notice) <= doc_trigrams for notice in texts)
        )

    expected = [
        (row["doc_id"], find_licenses(row["text"]))
        for row in read_table_rows(medium_data, "documents")
    ]
    assert any(licenses for _, licenses in expected)
    assert_same_rows(document_licenses(spark, medium_data).drop("matches"), expected)
