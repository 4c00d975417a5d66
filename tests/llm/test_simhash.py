import random
import re

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, documents, generate_text
from tidemill.llm.simhash import link_fingerprints, near_duplicates


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def groups(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def brute_force_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_and_clusters_match_brute_force(spark):
    base_text = generate_text(1, 1500)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, f"{base_text} {generate_text(doc_id, doc_id % 9)}")
            for doc_id in range(40, 10, -1)
        ),
        (50, "Two WORDS"),
        (51, "two\x0bwords"),
        (52, "two\xa0words"),
        (None, "two words"),
    ]
    doc_fingerprints = [
        (doc_id, to_signed_int64(reference_simhash(text))) for doc_id, text in rows
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    clusters = groups(fingerprints, brute_force_close_pairs(fingerprints, 2))
    assert max(map(len, clusters.values())) > 3

    def build_expected_row(doc_id, fingerprint):
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in clusters[fingerprint]
        ]
        canonical_id = min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        )
        return (
            doc_id,
            fingerprint,
            canonical_id,
            len(member_ids),
            doc_id == canonical_id,
        )

    result_df = near_duplicates(documents(spark, rows)).drop("text_key")
    assert row_multiset(result_df, "*") == row_multiset(
        build_expected_row(*row) for row in doc_fingerprints
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_links_respect_hamming_distance_and_preserve_connected_components(
    spark, distance
):
    rng = random.Random(distance)
    fingerprints = {0, -1, -(2**63)}
    for _ in range(12):
        fingerprint = rng.getrandbits(64)
        for _ in range(6):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(52, 64), rng.randint(1, 5))
            )
            fingerprints.add(to_signed_int64(fingerprint))
    fingerprints_df = documents(
        spark, ((fingerprint, "") for fingerprint in fingerprints)
    ).selectExpr("doc_id AS fingerprint")
    edges = [
        tuple(edge) for edge in link_fingerprints(fingerprints_df, distance).collect()
    ]
    assert set(edges) <= set(brute_force_close_pairs(fingerprints, distance))
    assert groups(fingerprints, edges) == groups(
        fingerprints, brute_force_close_pairs(fingerprints, distance)
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
