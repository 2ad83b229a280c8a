import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from millrace.llm import queries
from millrace.llm.golay import fuzzy_keys, nearby_codewords
from millrace.llm.simhash import fingerprint_groups, near_duplicate_groups, simhash
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    create_empty_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import create_df


def brute_force_cluster(fingerprints: dict, max_distance: int) -> dict:
    clusters = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (
            (fingerprints[left_id] ^ fingerprints[right_id]) % 2**64
        ).bit_count() <= max_distance and right_id not in clusters[left_id]:
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(cluster) for doc_id, cluster in clusters.items()}


def test_simhash_is_bitwise_majority_of_shingle_xxhash64(spark):
    texts = [
        "One",
        "one\x0bTWO",
        "a b c d",
        "É é\u00a0x\x1cy z",
        "go go go go on",
        generate_text(1, 300, "bb"),
    ]
    texts += ["", " \r\n", None]
    shingles = []
    for doc_id, text in enumerate(texts):
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingles += [
            (doc_id, " ".join(words[start : start + 3]))
            for start in range(max(len(words) - 2, bool(words)))
        ]
    hashes = (
        create_df(spark, "doc_id long, shingle string", shingles)
        .select("doc_id", xxhash64("shingle"))
        .collect()
    )
    for doc_id, fingerprint in (
        documents(spark, texts).select("doc_id", simhash("text")).collect()
    ):
        doc_hashes = [value for hash_doc_id, value in hashes if hash_doc_id == doc_id]
        majority_bits = [
            bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in doc_hashes) > len(doc_hashes)
        ]
        assert fingerprint % 2**64 == sum(1 << bit for bit in majority_bits)


def test_each_word_has_one_or_six_nearby_codewords():
    indices = nearby_codewords(np.arange(5 << 11, 6 << 11), 23, 1)
    assert np.bincount([len(set(row)) for row in indices.tolist()]).tolist() == [
        0,
        277,
        0,
        0,
        0,
        0,
        1771,
    ]


def test_fingerprints_within_hamming_distance_two_share_a_key():
    flip_masks = np.array(
        [1 << a | 1 << b for a in range(64) for b in range(a + 1)], np.uint64
    ).view(np.int64)
    for fingerprint in np.random.default_rng(1).integers(-(2**63), 2**63, 20):
        _, base_keys = fuzzy_keys(np.array([fingerprint]), 2)
        row_indices, neighbor_keys = fuzzy_keys(fingerprint ^ flip_masks, 2)
        assert len(base_keys) <= 16
        assert len(set(row_indices[np.isin(neighbor_keys, base_keys)])) == len(
            flip_masks
        )


@pytest.mark.parametrize(
    ("max_distance", "crowd"), [(0, 16), (1, 2), (2, 1), (2, 16), (2, 10_000), (3, 4)]
)
def test_clusters_match_brute_force_with_skewed_buckets(spark, max_distance, crowd):
    rng, values = random.Random(crowd), []
    for cluster_size, max_flips in [(300, 4)] + [(5, 3)] * 40:
        center, variable_bits = rng.getrandbits(64), rng.sample(range(64), 24)
        bit_flips = (
            rng.sample(variable_bits, rng.randint(0, max_flips))
            for _ in range(cluster_size)
        )
        values += [center ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    values += [(1 << bits) - 1 for bits in range(0, 65, 2)]
    fingerprints = {rng.randint(-(2**62), 2**62): value - 2**63 for value in values}
    fingerprints_df = create_df(
        spark, "doc_id long, fingerprint long", list(fingerprints.items())
    )
    actual = collect_by_doc_id(
        fingerprint_groups(fingerprints_df, max_distance, crowd=crowd)
    )
    assert {
        doc_id: row["component_id"] for doc_id, row in actual.items()
    } == brute_force_cluster(fingerprints, max_distance)


def test_handles_edge_cases_and_empty_input(spark):
    actual = collect_by_doc_id(
        near_duplicate_groups(create_edge_case_documents_df(spark))
    )
    assert {doc_id: row["component_id"] for doc_id, row in actual.items()} == {
        doc_id: doc_id for doc_id in EDGE_CASE_TEXTS
    } | {2: 1, 3: 1}
    assert (
        collect_by_doc_id(near_duplicate_groups(create_empty_documents_df(spark))) == {}
    )


def test_job_matches_brute_force(spark, data_dir):
    actual = collect_by_doc_id(queries.simhash_near_dedup(spark, data_dir))
    assert all(
        re.fullmatch("[0-9a-f]{16}", row["fingerprint"]) for row in actual.values()
    )
    expected = brute_force_cluster(
        {doc_id: int(row["fingerprint"], 16) for doc_id, row in actual.items()}, 2
    )
    assert {doc_id: row["component_id"] for doc_id, row in actual.items()} == expected
