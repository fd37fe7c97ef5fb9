"""Test SimHash fingerprints, near-duplicate search and connected components against brute force."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.comparing import values
from tests.llm.corpora import (
    by_id,
    create_docs_df,
    write_corpus,
    lower,
    make_edge_case_corpus,
    generate_text,
    split_words,
)
from waybill.llm.components import connected_components
from waybill.llm.queries import near_duplicate_groups
from waybill.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicates,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(edges) -> dict[int, int]:
    components = {}
    for src, dst in edges:
        if src != dst:
            component = components.get(src, {src}) | components.get(dst, {dst})
            components.update(dict.fromkeys(component, component))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple[int, int]]:
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def test_near_duplicate_groups_match_brute_force(spark, tmp_path):
    body = generate_text(99, 900)
    similar_texts = [
        f"{body} {generate_text(seed, seed % 12)}" for seed in range(80)
    ] + [body.upper()] * 3
    docs = make_edge_case_corpus() + list(enumerate(similar_texts, 1000))
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    components = reference_connected_components(
        find_pairs_within_distance(fingerprints, 2)
    )
    assert len({fingerprints[doc_id] for doc_id in components}) > 20
    assert by_id(near_duplicate_groups(spark, write_corpus(tmp_path, docs))) == {
        doc_id: {
            "fingerprint": f"{value:016x}",
            "component_id": components.get(doc_id, doc_id),
        }
        for doc_id, value in fingerprints.items()
    }


@pytest.mark.parametrize(
    "distance, crowd",
    [(0, 4), (1, 1), (1, 999), (2, 1), (2, 4), (2, 999), (3, 4), (4, 4), (4, 999)],
)
def test_edges_preserve_components_for_any_bucket_size_threshold(
    spark, side_by_side, distance, crowd
):
    def check(distance, crowd):
        rng = random.Random(distance)
        hashes = [0, (1 << 64) - 1, rng.getrandbits(64)]
        for _ in range(150):
            bits_to_flip = rng.sample(range(64), rng.randint(1, distance + 2))
            hashes.append(rng.choice(hashes) ^ sum(1 << bit for bit in bits_to_flip))
        fingerprints = dict(enumerate(set(hashes)))
        signed_rows = [
            (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
        ]
        nodes_df = spark.createDataFrame(signed_rows, "node long, fingerprint long")
        edges = (
            find_near_duplicate_edges(nodes_df, distance, crowd)
            .filter("one != other")
            .distinct()
            .collect()
        )
        assert reference_connected_components(edges) == reference_connected_components(
            find_pairs_within_distance(fingerprints, distance)
        )

    side_by_side(check)


def test_connected_components_handles_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(150)]
        + [(500, n) for n in range(400, 800)]
        + [(900, -3)]
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long"), 50
    )
    assert dict(components_df.collect()) == reference_connected_components(edges)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    first = generate_text(1, 300)
    second = generate_text(2, 300)
    docs = [
        (5, first),
        (5, first),
        (8, first.upper()),
        (6, second),
        (None, second),
        (9, None),
    ]
    deduplicated_df = drop_near_duplicates(
        create_docs_df(spark, [*docs, (10, " ")]).withColumn("rank", F.lit("mine"))
    )
    assert values(deduplicated_df, "doc_id", "rank") == [
        (doc_id, "mine") for doc_id in (None, 5, 6, 9)
    ]


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        near_duplicates(create_docs_df(spark, []), max_distance=5)
