import random
import re
from itertools import combinations

import pytest
import xxhash
from hypothesis import example, given, settings
from hypothesis import strategies as st

from skyledger.llm import simhash
from skyledger.operators import skew
from tests.building import collect_row_counts
from tests.llm.building import (
    document,
    make_documents,
    make_edge_case_rows,
    prose,
    table,
    with_conflicting_columns,
)


def plain_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def is_within_hamming_radius(a, b, radius):
    return ((a ^ b) % 2**64).bit_count() <= radius


@settings(deadline=None)
@given(st.text() | st.text("aBÉ \t\n\v\f\r\x1c\x85\u00a0"))
@example("a " * 70_000 + "b c d")
def test_fingerprint_matches_reference_implementation(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_every_bit_combination_within_radius_is_excluded_by_some_mask(radius):
    for fixed_bits in (0, simhash.build_covering_masks(max(radius, 1))[0]):
        masks = simhash.build_covering_masks(radius, fixed_bits)
        assert all(mask & fixed_bits == fixed_bits != mask for mask in masks)
        for flipped_bits in combinations(
            [1 << b for b in range(64) if not fixed_bits >> b & 1], radius
        ):
            assert any(mask & sum(flipped_bits) == 0 for mask in masks)


@pytest.mark.parametrize(
    ("radius", "max_bucket"), [(0, 8), (2, 2_048), (2, 3), (3, 40)]
)
def test_connected_components_match_brute_force(spark, radius, max_bucket):
    rng = random.Random(radius)
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 16)
    fingerprints = {
        centre ^ sum(1 << b for b in rng.sample(variable_bits, rng.randint(0, 6)))
        for _ in range(500)
    }
    for fingerprint in [rng.getrandbits(64) for _ in range(60)]:
        for _ in range(5):
            fingerprint ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(fingerprint)
    fingerprints = [value - 2**63 for value in fingerprints]
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints * 2], "fingerprint long"
    )
    edges = simhash.build_fingerprint_edges(
        fingerprints_df, radius, max_bucket
    ).collect()
    brute_force_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if is_within_hamming_radius(*pair, radius)
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_edges
    )


def test_exact_and_near_duplicates_are_grouped_under_min_id(spark):
    texts = [prose(i % 4, words=1_500) + f" ending{i}" for i in range(24)]
    texts += [prose(50).upper(), prose(50).replace(" ", "\t ")] * 20 + [
        prose(51),
        prose(52),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    ids = range(len(texts))
    components = reference_components(
        ids,
        [
            (a, b)
            for a, b in combinations(ids, 2)
            if is_within_hamming_radius(fingerprints[a], fingerprints[b], 2)
        ],
    )
    assert len(set(components.values())) < len(set(fingerprints))
    groups_df = simhash.find_near_duplicate_groups(
        make_documents(spark, list(map(document, ids, texts)))
    )
    groups_df = groups_df.withColumn(
        "fingerprint", simhash.to_hex(groups_df.fingerprint)
    )
    assert collect_row_counts(groups_df) == {
        (i, f"{fingerprints[i]:016x}", min(components[i])): 1 for i in ids
    }


def test_every_edge_case_row_is_assigned_a_group(spark):
    groups_df = simhash.find_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    )
    blanks = {(doc_id, 9002): 1 for doc_id in (None, 9002, 9003, 9004)}
    singletons = {(doc_id, doc_id): 1 for doc_id in (None, 9005, 9006, -(2**63))}
    duplicate_ids = {(9007, 9007): 2, (9008, 9008): 2}
    assert (
        collect_row_counts(groups_df, "doc_id", "component_id")
        == blanks | singletons | duplicate_ids
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_deduplication_keeps_exactly_one_row_per_group(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    documents_df = with_conflicting_columns(
        make_documents(spark, make_edge_case_rows())
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    unique_id_counts = {
        (doc_id,): 1 for doc_id in (None, 9002, 9005, 9006, 9007, -(2**63))
    }
    assert (deduplicated_df.columns, collect_row_counts(deduplicated_df, "doc_id")) == (
        documents_df.columns,
        unique_id_counts | {(9008,): 2},
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(make_documents(spark, [])).collect() == []
