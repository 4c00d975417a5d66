import random
import re

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, documents, generate_text
from tidemill.llm import license_templates as wording
from tidemill.llm import queries
from tidemill.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from tidemill.llm.licenses import LicenseScanner, band_count


def shingles(text):
    words = re.findall(r"\w+", text.lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


@pytest.mark.parametrize("similarity", [0.15, 0.3, 0.8])
def test_band_count_is_minimal_for_false_negative_rate(similarity):
    num_bands = band_count(similarity, 1e-6)
    assert (
        (1 - similarity**2) ** num_bands
        <= 1e-6
        < (1 - similarity**2) ** (num_bands - 1)
    )


def test_each_template_matches_only_its_license_at_any_offset():
    texts = [
        f"{generate_text(n, n)} {template.text.upper()} {generate_text(n, n % 7)}"
        for n, template in enumerate(COMMON_LICENSES)
    ]
    actual = [
        [(match.license, match.containment) for match in matches]
        for matches in LicenseScanner().matches(texts)
    ]
    assert actual == [[(template.license, 1.0)] for template in COMMON_LICENSES]


def test_edited_notices_match_by_containment_threshold():
    # These license templates are synthetic.
    templates = tuple(
        LicenseTemplate(f"L{n}", generate_text(n, num_words))
        for n, num_words in enumerate([6, 9, 17, 30, 56, 110, 400])
    )
    rng, texts = random.Random(0), []
    for seed in range(100, 400):
        words = rng.choice(templates).text.split()
        for _ in range(rng.randint(0, 1 + len(words) // 15)):
            words[rng.randrange(len(words))] = "edited"
        texts.append(
            f"{generate_text(seed, rng.randint(0, 300))} {' '.join(words)} {generate_text(-seed, rng.randint(0, 50))}"
        )

    def compute_expected_matches(text):
        scores = (
            (
                name,
                len(shingles(template_text) & shingles(text))
                / len(shingles(template_text)),
            )
            for name, template_text in templates
        )
        return [
            (name, containment) for name, containment in scores if containment >= 0.8
        ]

    actual = [
        [(match.license, match.containment) for match in matches]
        for matches in LicenseScanner(templates).matches(texts)
    ]
    assert actual == list(map(compute_expected_matches, texts))
    assert 100 < sum(map(bool, actual)) < 280


def test_scan_returns_licenses_and_match_offsets_per_row(spark):
    license_comment = "\n".join(f" * {line}" for line in wording.MIT_GRANT.splitlines())
    text = f"İ 😀 {generate_text(1, 50_000)} All rights reserved. ALL RIGHTS RESERVED\n{license_comment}"
    rows = [
        *EDGE_CASE_ROWS,
        (1, text),
        (2, "all rights"),
        (3, "reserved"),
        *[(None, "Released under CC0 1.0")] * 2,
    ]
    scanned_df = LicenseScanner().scan(documents(spark, rows))

    expected = {
        text: ["LicenseRef-All-Rights-Reserved", "MIT"],
        "Released under CC0 1.0": ["CC0-1.0"],
    }
    assert row_multiset(scanned_df, "doc_id", "licenses") == row_multiset(
        (doc_id, expected.get(doc_text, [])) for doc_id, doc_text in rows
    )
    matched_texts = [
        text[match.start : match.end]
        for match in scanned_df.filter("doc_id = 1").first().matches
    ]
    assert matched_texts == [
        "All rights reserved",
        "ALL RIGHTS RESERVED",
        license_comment[3:-1],
    ]
    assert LicenseScanner().scan(documents(spark, [])).collect() == []


def test_detects_corpus_notices_without_false_positives(spark, stored_tables):
    notices = {
        "Apache-2.0": "licensed under the apache license, version 2.0",
        "CC-BY-NC-4.0": "licensed under cc by-nc 4.0",
        "GPL-3.0": "licensed under the gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "released under the mit license",
    }
    sf_dir = str(stored_tables / "sf0.01")
    result_df = queries.license_notices(spark, sf_dir).join(
        queries.read_corpus_table(spark, sf_dir, "documents"), "doc_id"
    )
    for row in result_df.collect():
        assert row.licenses == [
            name for name, notice in notices.items() if notice in row.text.lower()
        ]
