from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

from brandweave.llm.corpus import read_corpus
from brandweave.llm.mixing import allocate_capped_targets, mix_sources
from brandweave.llm.queries import source_mix
from brandweave.llm.splitting_tree import (
    SplittingTree,
    sample_hypergeometric,
    feistel_permute,
)
from brandweave.workspace import ROWS_PER_TASK_SETTING
from tests.llm.corpora import create_df_with_clashing_columns, split_words
from tests.support import bag, records, rows


def compute_redistributed_targets(sizes):
    weights, capped = (
        dict(
            zip(
                sorted(sizes, key=lambda source: (source is None, source)),
                cycle([1, 2, 3]),
            )
        ),
        {},
    )
    while True:
        remaining, uncapped_weight = sum(sizes.values()) - sum(capped.values()), sum(
            weights[source] for source in weights.keys() - capped
        )
        targets = {
            source: capped.get(source, remaining * weights[source] / uncapped_weight)
            for source in weights
        }
        if not (
            newly_capped := {
                source: 3.0 * sizes[source]
                for source in sizes
                if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= newly_capped


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    assert allocate_capped_targets(
        Fraction(100), [1, 1, 2, 0, 5], [99, 28, 10, 50, 0]
    ) == [62, 28, 10, 0, 0]


@pytest.mark.parametrize("scale", [1, 10**10])
def test_samples_have_hypergeometric_mean_and_variance(scale):
    counts = np.array([10, 30, 0, 60]) * scale
    sample_size = 40 * scale
    rng = np.random.default_rng(0)
    samples = np.array(
        [sample_hypergeometric(counts, sample_size, rng) for _ in range(3000)]
    )
    total = 100 * scale
    assert (samples.sum(axis=1) == sample_size).all() and (samples <= counts).all()
    proportions = counts / total
    assert samples.mean(axis=0) == pytest.approx(sample_size * proportions, rel=0.02)
    assert samples.var(axis=0) == pytest.approx(
        sample_size
        * proportions
        * (1 - proportions)
        * (total - sample_size)
        / (total - 1),
        rel=0.1,
    )


@pytest.mark.parametrize("limit", [1, 2, 5, 16, 17, 1000])
def test_blocks_are_permuted(limit):
    permuted = feistel_permute(
        np.arange(limit), np.full(limit, limit), np.full(limit, 7, np.uint64)
    ).tolist()
    assert sorted(permuted) == list(range(limit)) and (
        limit < 10 or permuted != sorted(permuted)
    )


def test_shards_are_balanced_and_fill_quotas_with_disjoint_blocks():
    sizes = np.array([1003, 40, 0, 5000, 7])
    quotas = np.array([2500, 120, 0, 1234, 7])
    shards = [
        SplittingTree(sizes, quotas, 10, 13, 0).draws(shard_id)
        for shard_id in range(13)
    ]
    assert np.ptp([len(shard["block"]) for shard in shards]) <= 1
    assert all(
        len(set(shard["source_no"])) > 1 and (np.diff(shard["source_no"]) < 0).any()
        for shard in shards
    )
    sampled = {
        column: np.concatenate([shard[column] for shard in shards])
        for column in shards[0]
    }
    assert (
        max(
            Counter(
                zip(sampled["source_no"], sampled["epoch"], sampled["block"])
            ).values()
        )
        == 1
    )
    assert (
        np.bincount(sampled["source_no"], sampled["block_size"]).tolist()
        == quotas.tolist()
    )
    assert (
        sampled["block"] * 10 + sampled["block_size"] <= sizes[sampled["source_no"]]
    ).all()


def test_each_source_meets_its_target_word_count(spark, on_all_tables):
    @on_all_tables
    def check(folder, _):
        documents = records(folder, "documents")
        sizes = Counter()
        sampled_counts = Counter()
        for row in documents:
            sizes[row.source] += len(split_words(row.text))
        targets = compute_redistributed_targets(sizes)
        result = source_mix(spark, folder).toArrow()
        expected = [
            (
                row.doc_id,
                len(split_words(row.text)),
                sizes[row.source],
                targets[row.source],
            )
            for row in documents
        ]
        assert rows(result, "doc_id", "size", "source_size", "target") == bag(expected)
        for row in result.to_pylist():
            sampled_counts[row["source"]] += row["taken"]
            assert 0 <= row["taken"] <= 3 * row["size"]
        assert all(
            abs(sampled_counts[source] - target) <= 0.5
            for source, target in targets.items()
        )


def test_rendered_mix_has_complete_blocks_and_is_independent_of_partitioning(
    spark, configure, sample
):
    documents_df = read_corpus(spark, sample, "documents")
    options = {"share": 0.1, "block_words": 64, "shards": 5}
    mix = (
        mix_sources(documents_df, {"src1": 3, "src2": 1}, **options).render().toArrow()
    )
    words_by_doc_id = {
        row.doc_id: split_words(row.text) for row in records(sample, "documents")
    }
    block_sizes = defaultdict(int)
    for chunk in mix.to_pylist():
        assert (
            split_words(chunk["text"])
            == words_by_doc_id[chunk["doc_id"]][chunk["first_word"] :][: chunk["words"]]
        )
        assert chunk["offset"] == block_sizes[chunk["shard"], chunk["position"]]
        block_sizes[chunk["shard"], chunk["position"]] += chunk["words"]
    assert (
        len(block_sizes) > 500 and sum(size != 64 for size in block_sizes.values()) <= 4
    )
    configure({ROWS_PER_TASK_SETTING: 2})
    assert rows(
        mix_sources(
            documents_df.repartition(7), {"src1": 3, "src2": 1}, **options
        ).render()
    ) == rows(mix)


def test_null_ids_and_duplicate_rows_are_treated_as_separate_documents(spark):
    documents = [
        (None, "a b ", None),
        *[(1, " c", None)] * 2,
        (1, "d", None),
        (2, None, None),
        (3, "left out", "other"),
    ]
    mixture = mix_sources(
        create_df_with_clashing_columns(
            spark, documents, "doc_id long, text string, source string"
        ),
        {None: 1},
        share=9,
    )
    assert rows(mixture.usage(), "doc_id", "taken") == bag(
        [(None, 6), *[(1, 3)] * 3, (2, 0), (3, 0)]
    )
    assert rows(mixture.render(), "doc_id", "text", "source") == bag(documents[:4] * 3)
