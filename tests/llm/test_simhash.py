"""Test SimHash fingerprints, covering masks and connected components against their definitions."""

from itertools import combinations
from random import Random

import pytest

from shelflake.llm import simhash
from shelflake.llm.components import connected_components
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted_by_doc_id, words
from tests.rows import frame


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_every_bit_difference_within_hamming_radius(radius):
    masks = simhash.covering_masks(0, radius)
    refined_masks = {mask: simhash.covering_masks(mask, radius) for mask in masks}
    for bits in combinations(range(64), radius):
        difference = sum(1 << bit for bit in bits)
        disjoint_mask = next(mask for mask in masks if not mask & difference)
        assert any(not mask & difference for mask in refined_masks[disjoint_mask])


def test_near_duplicate_groups_match_all_pairs_comparison(spark):
    rng, texts = Random(1), [
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two\nwords",
        "a b c a b c",
        "long text " * 70_000,
    ]
    for _ in range(12):
        tokens = words(rng, 300)
        for _ in range(10):
            tokens[rng.randrange(len(tokens))] = "edit"
            texts.append(" ".join(tokens))
    texts += [texts[-1]] * 70
    fingerprints = [brute_force.fingerprint(text) for text in texts]
    expected = brute_force.groups(fingerprints, 2)
    assert 30 < len(set(expected)) < len(set(fingerprints))

    actual = collect_sorted_by_doc_id(
        simhash.near_duplicates(documents(spark, texts)).drop("text")
    )
    assert [row["fingerprint"] for row in actual] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row["component_id"] for row in actual] == expected


def test_oversized_buckets_preserve_connectivity(spark):
    rng = Random(2)
    bucket_mask = simhash.covering_masks(simhash.covering_masks(0, 2)[0], 2)[0]
    free_bits = [bit for bit in range(63) if not bucket_mask >> bit & 1]
    # Fingerprints that share a bucket at two levels, plus a sparser cluster around them.
    dense = {
        sum(1 << bit for bit in free_bits if rng.random() < 0.5) for _ in range(150)
    }
    sparse = {sum(1 << bit for bit in rng.sample(range(63), 4)) for _ in range(1_200)}
    fingerprints = sorted(value ^ -0x1234_5678_9ABC for value in dense | sparse)
    expected = {
        value: fingerprints[root_index]
        for value, root_index in zip(fingerprints, brute_force.groups(fingerprints, 2))
    }
    assert len(dense) > simhash.MAX_BUCKET_SIZE

    edges_df = simhash.links(
        frame(
            spark,
            [{"fingerprint": value} for value in fingerprints],
            "fingerprint long",
        ),
        2,
    )
    roots = dict(connected_components(edges_df).collect())
    assert {value: roots.get(value, value) for value in fingerprints} == expected


def test_path_and_star_graphs_each_form_one_component(spark):
    path_nodes = Random(3).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(100, 600)),
        (77, 77),
    ]
    roots_df = connected_components(
        frame(spark, [{"a": a, "b": b} for a, b in edges], "a long, b long")
    )
    assert dict(roots_df.collect()) == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 600), 999], 100
    )
