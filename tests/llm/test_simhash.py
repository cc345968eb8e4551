"""Test SimHash fingerprints, covering masks and clusters against brute-force references."""

import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from marginwise.llm.covering import build_covering_masks, find_near_duplicate_edges
from marginwise.llm.simhash import drop_near_duplicates, find_near_duplicates
from marginwise.schemas import INTEGER, make_schema
from marginwise.session import create_small_dataframe
from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, prose, split_words

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_by_brute_force(fingerprints, radius):
    pairs = combinations(set(fingerprints), 2)
    edges = [
        (src, dst) for src, dst in pairs if ((src ^ dst) % 2**64).bit_count() <= radius
    ]
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_at_every_level(radius):
    fixed_mask = 0
    while (
        len(free_bits := [bit for bit in range(64) if not fixed_mask >> bit & 1])
        > radius
    ):
        masks = build_covering_masks(radius, fixed_mask)
        flips = np.array(
            [sum(1 << b for b in bits) for bits in combinations(free_bits, radius)],
            "u8",
        )
        assert (
            ((flips[:, None] & np.array(masks, "i8").view("u8")) == 0).any(axis=1).all()
        )
        assert all(
            mask & fixed_mask == fixed_mask and mask != fixed_mask for mask in masks
        )
        fixed_mask = masks[0]


@pytest.mark.parametrize("radius, bucket_limit", [(3, 1024), (3, 32), (2, 16)])
def test_edges_yield_same_components_as_brute_force(
    spark, configure, radius, bucket_limit
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    rng = random.Random(radius)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [flip_random_bits(0, rng.randrange(7)) for _ in range(700)] + [
        rng.getrandbits(64)
    ]
    for _ in range(400):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([radius, radius, radius + 1]))
        )
    fingerprints = list({value - (value >> 63 << 64) for value in fingerprints})
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints), make_schema(fingerprint=INTEGER)
    )
    edges = find_near_duplicate_edges(fingerprints_df, radius, bucket_limit).collect()
    assert find_connected_components(fingerprints, edges) == cluster_by_brute_force(
        fingerprints, radius
    )


def test_clusters_and_deduplicates_edited_and_edge_case_documents(spark):
    edited_texts = [f"{prose(n % 5, 900)} {prose(n, n)}" for n in range(60)]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate([*edited_texts, "two WORDS", "a b c d"], start=100),
    ]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    components = cluster_by_brute_force(fingerprints, 3)
    assert max(map(len, components.values())) > 2

    def make_expected_row(doc_id, fingerprint):
        ids = [
            row[0]
            for row, f in zip(rows, fingerprints, strict=True)
            if f in components[fingerprint]
        ]
        return (
            doc_id,
            f"{fingerprint:016x}",
            min(set(ids) - {None}, default=None),
            len(ids),
        )

    docs = make_documents_df(spark, rows)
    actual = find_near_duplicates(docs).collect()
    assert_rows_equal(
        [row[:4] for row in actual],
        map(make_expected_row, [r[0] for r in rows], fingerprints),
    )
    kept_rows = [row for row in actual if row.kept]
    kept_per_component = Counter(
        components[int(row.fingerprint, 16)] for row in kept_rows
    )
    assert kept_per_component == Counter(set(components.values()))
    assert all(row.doc_id == row.component_id for row in kept_rows)

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_rows_equal(deduped_df.select("doc_id"), [(row.doc_id,) for row in kept_rows])


def test_find_near_duplicates_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()
