from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.mixing import (
    Layout,
    permute,
    plan_mix,
    shard_counts,
    allocate_by_weight,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_empty_documents_df,
    create_edge_case_documents_df,
    read_sample_rows,
)
from tests.support import create_df, collect_sorted_rows


def allocate_iteratively(sizes, weights, total):
    capped = {}
    while True:
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        shares = {
            s: (total - sum(capped.values())) * weights[s] / uncapped_weight
            for s in sizes
            if s not in capped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in shares
                if shares[source] > 2 * sizes[source]
            }
        ):
            return shares | capped
        capped |= newly_capped


@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 5)), max_size=8),
    st.sampled_from([0.5, 1.5, 3]),
)
def test_allocation_matches_iterative_redistribution(sources, scale):
    sizes, weights = (
        {str(i): source[field] for i, source in enumerate(sources)} for field in (0, 1)
    )
    total = scale * sum(sizes.values())
    assert allocate_by_weight(sizes, weights, total, 2) == pytest.approx(
        allocate_iteratively(sizes, weights, total)
    )


@given(st.integers(1, 700), st.integers(0, 2**64 - 1))
def test_permute_returns_permutation_for_any_key(size, key):
    assert sorted(
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
    ) == list(range(size))


def test_shard_counts_are_multinomial_and_sum_to_quotas():
    quotas = np.array([30_000, 0, 9_950, 3])
    counts, offsets = map(
        np.array,
        zip(*(shard_counts(shard, quotas, 100, seed=5) for shard in range(400))),
    )
    assert counts.sum(axis=0).tolist() == quotas.tolist()
    assert counts.sum(axis=1).tolist() == [100] * 399 + [53]
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert counts[:-1, 0].var() == pytest.approx(100 * 0.75 * 0.25, rel=0.4)


def test_blocks_match_plan_and_complete_each_epoch_before_repeating_words(spark):
    sources = {
        doc_id: ["hot", "hot", "small", None, "hot", "unweighted"][doc_id % 6]
        for doc_id in range(240)
    }
    sizes = {
        key: key % (7 if source == "small" else 53) for key, source in sources.items()
    }
    words = {key: [f"é{key}:{i}" for i in range(size)] for key, size in sizes.items()}
    rows = [
        (key, source, " \n"[key % 2].join(["", *words[key]]))
        for key, source in sources.items()
    ]
    docs = create_df(spark, "doc_id long, source string, text string", rows)
    weights = {"hot": 1, "small": 5, None: 1}
    mix = plan_mix(
        docs, weights, scale=0.6, layout=Layout(block_words=16, shard_blocks=10)
    )
    blocks = mix.blocks().collect()
    usage = collect_by_doc_id(mix.usage())

    assert sorted((block.shard, block.position) for block in blocks) == [
        divmod(n, 10) for n in range(len(blocks))
    ]
    assert sum(block.n_words != 16 for block in blocks) <= 5
    for block in blocks:
        word_doc_ids = [int(word[1:].partition(":")[0]) for word in block.text.split()]
        assert (
            len(word_doc_ids) == block.n_words
            and list(dict.fromkeys(word_doc_ids)) == block.doc_ids
        )
        assert {sources[key] for key in word_doc_ids} == {block.source}
    word_counts = Counter(word for block in blocks for word in block.text.split())
    assert all(
        usage[key]["taken"] == sum(word_counts[word] for word in words[key])
        for key in sources
    )
    for source, epochs in {
        "hot": {0, 1},
        None: {1, 2},
        "small": {2},
        "unweighted": {0},
    }.items():
        source_doc_ids = [key for key in sources if sources[key] == source]
        assert {
            word_counts[word] for key in source_doc_ids for word in words[key]
        } == epochs
        assert sum(usage[key]["taken"] for key in source_doc_ids) == round(
            usage[source_doc_ids[0]]["target"]
        )

    same_seed_df, other_seed_df = (
        plan_mix(docs.repartition(5), weights, 0.6, layout=Layout(16, 10, seed)).pieces
        for seed in (0, 1)
    )
    assert (
        collect_sorted_rows(mix.pieces)
        == collect_sorted_rows(same_seed_df)
        != collect_sorted_rows(other_seed_df)
    )


def test_handles_edge_cases_and_empty_input(spark):
    mix = queries.standard_mix(create_edge_case_documents_df(spark))
    usage = collect_by_doc_id(mix.usage())
    assert {key: row["size"] for key, row in usage.items()} == {
        k: len((t or "").split()) for k, t in EDGE_CASE_TEXTS.items()
    }
    n_sampled_words = sum(row["taken"] for row in usage.values())
    assert (
        sum(len(block.text.split()) for block in mix.blocks().collect())
        == n_sampled_words
    )
    for docs in (
        create_empty_documents_df(spark),
        create_edge_case_documents_df(spark).filter("doc_id IN (1, 2, 3)"),
    ):
        mix = queries.standard_mix(docs)
        assert collect_sorted_rows(mix.blocks()) == [] and set(
            collect_sorted_rows(mix.usage(), "target", "taken")
        ) <= {(0, 0)}


def test_job_meets_target_for_each_source(spark, data_dir):
    result = collect_by_doc_id(queries.source_mixing(spark, data_dir))
    sizes = Counter()
    sampled_counts = Counter()
    for row in read_sample_rows(data_dir):
        sizes[row["source"]] += len(row["text"].encode().split())
        sampled_counts[row["source"]] += result[row["doc_id"]]["taken"]
    targets = allocate_iteratively(
        sizes, dict(zip(sorted(sizes), [3, 1, 2] * len(sizes))), 1.5 * sizes.total()
    )
    assert dict(sampled_counts) == pytest.approx(targets, abs=0.51)
    for row in result.values():
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert 0 <= row["taken"] <= 2 * row["size"]
