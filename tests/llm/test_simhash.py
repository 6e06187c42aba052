import random
import re
from itertools import combinations

import pytest
import xxhash

from calltide.llm import plans
from calltide.llm.simhash import SimHash
from calltide.operators.components import connected_components
from calltide.session import create_local_df
from tests.llm.corpus import (
    DOCUMENTS_DDL,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_close, collect_sorted_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups_of(nodes, edges):
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in groups[a]:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return groups


def reference_near_duplicate_groups(fingerprints, max_distance=3):
    pairs = combinations(set(fingerprints), 2)
    return groups_of(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % (1 << 64)).bit_count() <= max_distance],
    )


def make_corpus_rows():
    near_duplicates = [
        f"{generate_prose(i % 3, 900)} {generate_prose(i, i % 4)}" for i in range(24)
    ]
    rows = [
        (i, text, "en", "web")
        for i, text in enumerate([*EDGE_CASE_TEXTS, "TWO\twords", *near_duplicates])
    ]
    return [
        *rows,
        rows[3],
        rows[3],
        (3, "same id", None, None),
        (None, "x", None, None),
        (None, "no id", None, None),
    ]


def test_fingerprints_and_groups_match_brute_force(spark, tmp_path):
    rows = make_corpus_rows()
    docs = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS_DDL), "fingerprint", "component_id"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    groups = reference_near_duplicate_groups(
        [fingerprint for _, fingerprint in doc_fingerprints]
    )
    assert max(map(len, groups.values())) > 2

    def min_doc_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in groups[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]
    assert_close(
        collect_sorted_rows(plans.group_near_duplicates(spark, str(tmp_path))), expected
    )


def test_deduplicate_keeps_one_row_per_group(spark, any_size):
    rows = make_corpus_rows()
    docs = with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS_DDL),
        "fingerprint",
        "row_hash",
        "document",
    )
    fingerprint_by_row = {row: reference_simhash(row[1]) for row in rows}
    groups = reference_near_duplicate_groups(fingerprint_by_row.values())
    expected = {}
    for row in rows:
        expected.setdefault(groups[fingerprint_by_row[row]], (*row, "mine"))
    deduplicated = SimHash().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert_close(
        collect_sorted_rows(deduplicated, *docs.columns[:5]), expected.values()
    )


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_links_match_all_pairs_connectivity_with_skewed_segment(spark, distance):
    rng, bit_patterns = random.Random(distance), set()
    for centre in (0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(150))):
        bit_patterns |= {
            centre,
            centre
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            ),
        }
    bit_patterns |= {0xABCDEF12 << 32 | rng.getrandbits(18) for _ in range(300)}
    fingerprints = [pattern - (pattern >> 63 << 64) for pattern in bit_patterns]
    df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = collect_sorted_rows(SimHash(max_distance=distance, block_size=16).links(df))
    assert groups_of(fingerprints, edges) == reference_near_duplicate_groups(
        fingerprints, distance
    )


def test_skewed_bucket_keeps_isolated_pairs_without_all_pairs_comparison(spark):
    rng, fingerprints = random.Random(8), set()
    for _ in range(1000):
        base = 0x2BCDEF12 << 32 | rng.getrandbits(32)
        fingerprints |= {
            base,
            base
            ^ sum(1 << bit for bit in rng.sample(range(33), rng.choice([3, 3, 4]))),
        }
    n_comparisons = spark.sparkContext.accumulator(0)

    class CountingSimHash(SimHash):
        def _verify(self, batches):
            for batch in batches:
                n_comparisons.add(
                    sum(
                        len(row["members"]) * len(row["others"])
                        for row in batch.to_pylist()
                    )
                )
                yield from super()._verify([batch])

    df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    assert groups_of(
        fingerprints, collect_sorted_rows(CountingSimHash(block_size=8).links(df))
    ) == reference_near_duplicate_groups(fingerprints)
    # Extending the segments by 11, 11 and 10 bits leaves about 26 comparisons per fingerprint, versus 1,000 for all pairs.
    assert 0 < n_comparisons.value < 30 * len(fingerprints)


def test_connected_components_handles_star_and_long_chain(spark):
    edges = (
        [(500, leaf) for leaf in range(1000)]
        + [(node, node + 1) for node in range(2000, 2060)]
        + [(7, 7)]
    )
    components = connected_components(create_local_df(spark, edges, "a long, b long"))
    assert sorted(
        size for _, size in collect_sorted_rows(components.groupBy("component").count())
    ) == [61, 1000]


def test_empty_input_returns_no_rows(spark):
    assert SimHash().components(documents(spark, [])).isEmpty()
