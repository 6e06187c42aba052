import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from calltide.llm.mixing import Mixer, weights_by_name, round_robin_weights
from calltide.llm.splitting_tree import split_quotas
from calltide.session import create_local_df
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

QUOTAS_DDL = "source_no int, n_blocks long"


def make_corpus_rows():
    sources = ["hot"] * 400 + ["Zed"] * 90 + ["tiny"] * 3 + ["é"] * 60 + [None] * 50
    rows = [
        (i, "w " * (1 + i * 7 % 40), None, source) for i, source in enumerate(sources)
    ]
    edge_case_rows = [(None, text, None, "odd") for text in EDGE_CASE_TEXTS[:-1]]
    return [*rows, *[rows[1]] * 300, *edge_case_rows, (900, "", None, "blank")]


def reference_capped_targets(sizes):
    """Compute per-source targets, redistributing the excess until none exceeds three epochs."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: 1 + i % 3 for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in over_cap}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }


def test_mix_meets_source_targets_and_matches_usage_report(spark, any_size):
    rows, sizes = make_corpus_rows(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").encode().split())
    docs = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS_DDL), "size", "rank", "shard", "place"
    )
    mix = Mixer(round_robin_weights(1, 2, 3), block_docs=3, min_shards=5).mix(docs)
    usage = mix.usage().collect()
    targets = reference_capped_targets(sizes)

    assert len(usage) == len(rows)
    assert all(row.taken == row.size * len(row.shards) <= 3 * row.size for row in usage)
    assert {row.source: row.source_size for row in usage} == sizes
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    for source, target in targets.items():
        assert sum(row.taken for row in usage if row.source == source) == pytest.approx(
            target, abs=3
        )

    mixed = mix.documents()
    assert mixed.columns == docs.columns and not re.search(
        "Python|Arrow|Pandas", get_physical_plan(mixed)
    )
    assignments = Counter(
        collect_sorted_rows(mixed.select("doc_id", spark_partition_id(), "shard"))
    )
    assert assignments == Counter(
        (row.doc_id, shard, "mine") for row in usage for shard in row.shards
    )


def test_mix_depends_on_seed_but_not_on_partitioning(spark):
    docs = create_local_df(spark, make_corpus_rows(), DOCUMENTS_DDL)
    weights = weights_by_name({"hot": 1, None: 1})
    baseline, repartitioned, reseeded = (
        Mixer(weights, volume=0.2, seed=seed).mix(df).documents().collect()
        for seed, df in [(1, docs), (1, docs.repartition(5)), (2, docs)]
    )
    assert baseline == repartitioned != reseeded and {
        row.source for row in baseline
    } == {"hot", None}


def test_single_long_document_is_repeated_only_if_closer_to_target(spark):
    docs = documents(spark, EDGE_CASE_TEXTS[-1:])
    sampled_words = [
        collect_sorted_rows(
            Mixer(round_robin_weights(1), volume).mix(docs).usage(), "taken"
        )
        for volume in (1.4, 1.6)
    ]
    assert sampled_words == [[(30_000,)], [(60_000,)]]


@pytest.mark.parametrize("share_that_fits", [0.3, 0.7])
def test_short_documents_fill_budget_when_long_document_does_not_fit(
    spark, share_that_fits
):
    docs = documents(spark, ["w " * 5000, *["w " * 10] * 4000])
    long_doc = (
        Mixer(round_robin_weights(1)).mix(docs).ranked.where("size = 5000").first()
    )
    target = long_doc.through - 5000 * (1 - share_that_fits) + 1
    assert target < 40_000

    usage = (
        Mixer(round_robin_weights(1), volume=target / 45_000)
        .mix(docs)
        .usage()
        .collect()
    )
    assert sum(row.taken for row in usage) == pytest.approx(target - 1)
    assert {row.taken for row in usage} == {0, 10}


def reference_greedy_selection(sizes, gap):
    """Return the ranks selected in one greedy pass, plus the smallest skipped one if it gets closer to the target."""
    selected, skipped = [], []
    for rank, size in enumerate(sizes):
        if size > gap:
            skipped.append((size, rank))
        elif size or not skipped:
            selected.append(rank)
            gap -= size
    return selected + [rank for size, rank in sorted(skipped)[:1] if size < 2 * gap]


def test_partial_epoch_matches_reference_greedy_selection(spark, any_size):
    sizes = np.random.default_rng(1).lognormal(3, 2, 6000).astype(int).tolist()
    docs = create_local_df(
        spark,
        [(i, "w " * size, None, f"s{i % 6}") for i, size in enumerate(sizes)],
        DOCUMENTS_DDL,
    )
    mix = Mixer(round_robin_weights(1), volume=0.4, block_docs=3).mix(docs)
    ranked = mix.ranked.orderBy("rank").collect()
    draws = mix.draws.collect()

    for source_no, target in collect_sorted_rows(mix.sources, "source_no", "target"):
        ranks = reference_greedy_selection(
            [row.size for row in ranked if row.source_no == source_no], target
        )
        source_draws = [row for row in draws if row.source_no == source_no]
        assert sorted(row.rank for row in source_draws) == sorted(ranks)
        shard_by_rank = {row.rank: row.shard for row in source_draws}
        assert all(
            shard_by_rank[rank] == shard_by_rank[ranks[pos - pos % 3]]
            for pos, rank in enumerate(ranks)
        )


def test_shard_size_grows_to_respect_max_shards(spark):
    mixed = (
        Mixer(round_robin_weights(1), block_docs=1, shard_words=2, max_shards=2)
        .mix(documents(spark, ["a b"] * 50))
        .documents()
    )
    assignments = collect_sorted_rows(mixed.select("doc_id", spark_partition_id()))
    assert [doc_id for doc_id, _ in assignments] == list(range(50))
    assert Counter(shard for _, shard in assignments) == {0: 25, 1: 25}


def test_empty_input_returns_empty_mix(spark):
    mix = Mixer(round_robin_weights(1)).mix(documents(spark, []))
    assert mix.usage().isEmpty() and mix.documents().isEmpty()


def test_split_quotas_preserves_totals_and_matches_random_shuffle_variance(spark):
    quotas = [3_000_000, 1_000_003, 500, 1, 0]
    n_shards = 300
    leaves = collect_sorted_rows(
        split_quotas(
            create_local_df(spark, list(enumerate(quotas)), QUOTAS_DDL),
            n_shards,
            seed=1,
        )
    )
    next_block = defaultdict(int)
    counts = np.zeros((len(quotas), n_shards))
    for shard, source, first_block, n_blocks in leaves:
        assert first_block == next_block[source]
        next_block[source] += n_blocks
        counts[source, shard] = n_blocks
    assert counts.sum(axis=1).tolist() == quotas and np.ptp(counts.sum(axis=0)) == 1
    for quota, source_counts in zip(quotas[:3], counts):
        assert source_counts.std() == pytest.approx(
            math.sqrt(quota / n_shards * (1 - quota / sum(quotas))), rel=0.15
        )


def test_split_quotas_stays_balanced_with_thousands_of_sources(spark):
    quotas = spark.range(2000).selectExpr("int(id) AS source_no", "40L AS n_blocks")
    counts = np.zeros((2000, 3))
    for shard, source, _, n_blocks in collect_sorted_rows(
        split_quotas(quotas, 3, seed=1)
    ):
        counts[source, shard] = n_blocks
    assert set(counts.sum(axis=1)) == {40} and np.ptp(counts.sum(axis=0)) == 1
    assert counts.std(axis=0) == pytest.approx(math.sqrt(40 / 3 * 2 / 3), rel=0.06)
