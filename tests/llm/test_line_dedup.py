import random
from collections import Counter
from os.path import commonprefix

import pyarrow as pa
import pytest

from corpus_pipeline import delete_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_unchanged,
    row_multiset,
    documents,
    generate_text,
)
from tidemill.llm.line_dedup import delete_repeated_runs, repeated_runs
from tidemill.llm.queries import deduplicated_lines
from tidemill.llm.suffix_array import (
    longest_common_prefixes,
    longest_previous_factors,
    suffix_array,
)
from tidemill.storage import scratch_tables


def brute_force_line_dedup(rows, min_chars=1):
    """Return the deduplicated text and the number of deleted lines for each distinct row."""
    seen_suffixes, results = [], {}
    line_counts = Counter(
        line for _, text in set(rows) for line in (text or "").split("\n")
    )

    def is_exempt(run):
        non_blank_lines = [line for line in run if line.strip()]
        is_coincidental = (
            len(line.split()) <= 2 and len(line) < 50 and line_counts[line] < 20
            for line in non_blank_lines
        )
        return len(non_blank_lines) <= 1 and all(is_coincidental)

    for doc_id, text in sorted(
        dict.fromkeys(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, deleted_indices = (text or "").split("\n"), set()
        for i in range(len(lines)):
            run = max(
                (commonprefix([lines[i:], suffix]) for suffix in seen_suffixes),
                key=len,
                default=[],
            )
            if sum(map(len, run)) >= min_chars and not is_exempt(run):
                deleted_indices.update(range(i, i + len(run)))
            seen_suffixes.append(lines[i:])
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in deleted_indices
        )
        results[doc_id, text] = (text and deduped_text, len(deleted_indices))
    return results


def test_suffix_array_lcp_and_lpf_match_naive_suffix_sort(spark):
    rng = random.Random(1)
    texts = [rng.choices([1, 2], k=rng.randint(1, 14)) for _ in range(25)]
    texts += [[1] * 16, [1] * 11 + [3], texts[0], [3, *texts[1]], [4]]
    suffixes = {
        100 * text_index + offset: text[offset:]
        for text_index, text in enumerate(texts)
        for offset in range(len(text))
    }
    rows = [
        dict(pos=pos, start=pos - pos % 100, end=pos + len(suffix), symbol=suffix[0])
        for pos, suffix in suffixes.items()
    ]
    sorted_positions = sorted(suffixes, key=lambda pos: (suffixes[pos], pos))

    def lcp_length(a, b):
        return len(commonprefix([suffixes[a], suffixes[b]]))

    with scratch_tables(spark) as materialize:
        symbols_df = spark.createDataFrame(pa.Table.from_pylist(rows))
        lcp_df = materialize(
            longest_common_prefixes(
                suffix_array(symbols_df, materialize), symbols_df, materialize
            )
        )
        assert row_multiset(lcp_df, "*") == row_multiset(
            (n, pos, n and lcp_length(sorted_positions[n - 1], pos))
            for n, pos in enumerate(sorted_positions)
        )
        expected_lpf = [
            (
                pos,
                max(
                    (
                        lcp_length(other, pos)
                        for other in sorted_positions
                        if other < pos
                    ),
                    default=0,
                ),
            )
            for pos in sorted_positions
        ]
        assert row_multiset(
            longest_previous_factors(
                lcp_df, len(sorted_positions), materialize, block_size=7
            ),
            "*",
        ) == row_multiset(expected_lpf)


@pytest.mark.parametrize("options", [{}, {"min_chars": 50}])
def test_delete_repeated_runs_matches_brute_force(spark, as_if_large, options):
    rng = random.Random(2)
    banner = generate_text(0, 20)
    line_pool = [
        banner,
        "",
        "}",
        "return x\r",
        *(generate_text(seed, 3) for seed in range(1, 4)),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (
                n,
                "\n".join(
                    rng.choices([*line_pool, generate_text(n, 9)], k=rng.randint(1, 8))
                ),
            )
            for n in range(60)
        ),
        (60, "\n".join([generate_text(60, 20)] * 8)),
        (61, banner),
        (62, f"{generate_text(62, 20)}\n{banner}"),
        (62, f"{generate_text(62, 20)}\n{banner}"),
        (None, f"{generate_text(62, 20)}\nmine"),
    ]
    expected = brute_force_line_dedup(rows, **options)
    assert expected[61, banner] == ("", 1) and expected[rows[-1]] == ("mine", 1)

    deduped_df = delete_repeated_runs(
        documents(spark, rows[::-1]), count_as="cut", **options
    )
    assert row_multiset(deduped_df, "doc_id", "text", "cut") == row_multiset(
        (row[0], *expected[row]) for row in rows
    )
    assert_extra_columns_unchanged(deduped_df)


def test_frequent_short_footers_keep_only_first_occurrence(spark, tmp_path):
    footers = ["All rights reserved.", "Read more", "Advertisement"]
    rows = [(n, f"{generate_text(n, 12)}\n{footers[n % 3]}") for n in range(60)]
    expected = row_multiset(
        [*rows[:3], *((n, generate_text(n, 12)) for n in range(3, 60))]
    )
    docs_df = documents(spark, rows).select("doc_id", "text")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        row_multiset(deduplicated_lines(spark, str(tmp_path)), "doc_id", "text")
        == expected
    )
    assert (
        row_multiset(
            delete_repeated_lines(spark, docs_df, str(tmp_path)), "doc_id", "text"
        )
        == expected
    )


def test_only_blank_runs_and_coincidental_repeats_are_exempt(spark):
    exempt_runs = ["\n \t\n", "Yes.", "\nThank you."]
    removable_runs = ["a b c", "Home\nAbout", "x" * 50, "版权所有"]
    rows = [
        (n, f"top {n}\n{run}\nend {n}")
        for n, run in enumerate((exempt_runs + removable_runs) * 2)
    ]
    # Exact duplicate rows count as one document, so they do not increase line frequencies.
    duplicate_rows = [rows[1]] * 20
    expected = [
        *rows[:-4],
        *duplicate_rows,
        *((n, f"top {n}\nend {n}") for n, _ in rows[-4:]),
    ]
    assert row_multiset(
        delete_repeated_runs(documents(spark, rows + duplicate_rows)), "doc_id", "text"
    ) == row_multiset(expected)


def test_repeated_runs_are_maximal_and_meet_min_length(spark):
    rows = [(1, "a\nb\nc"), (2, "c\nd"), (3, "x\na\nb\nc\nd\ny\na")]
    runs_df = repeated_runs(documents(spark, rows), min_chars=1, min_lines=2)
    assert row_multiset(runs_df.drop("text_key"), "*") == row_multiset(
        [(3, 1, 3, 3), (3, 3, 2, 2)]
    )


def test_document_with_many_deletions_keeps_unique_lines(spark):
    banner = generate_text(0, 20)
    unique_lines = list(map(str, range(40_000)))
    (row,) = delete_repeated_runs(
        documents(spark, [(1, f"\n{banner}\n".join(unique_lines))])
    ).collect()
    assert (row.text.split("\n"), row.lines_deleted) == (
        ["0", banner, *unique_lines[1:]],
        39_998,
    )


def test_empty_input_returns_no_rows(spark):
    assert delete_repeated_runs(documents(spark, [])).count() == 0
