import random
from itertools import accumulate

import numpy as np
import pytest

from calltide.operators.joins import lookup_join
from calltide.operators.quantiles import exact_quantiles
from calltide.operators.sequences import (
    get_latest_records,
    with_next_row,
    with_running_total,
)
from calltide.session import (
    TooLargeError,
    collect_bounded,
    create_local_df,
    run_concurrently,
    settings,
    get_shared_folder,
)
from tests.support import assert_close, get_physical_plan, collect_sorted_rows

QUANTILES = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "greatest": 1.0}


def test_exact_quantiles_match_numpy(spark, any_size):
    rng = np.random.default_rng(1)
    groups = {
        "crowded": 1 - rng.random(3001) * 1e-9,
        "spread": np.append(rng.normal(size=500), [-1e12, 1e12]),
        "ratings": rng.integers(1, 11, 400),
        None: [2.0, 3.0],
        "single": [7.0],
    }
    rows = [
        (group, float(value)) for group, values in groups.items() for value in values
    ]
    df = create_local_df(spark, rows, "name string, value double")

    result = exact_quantiles(df, ["name"], QUANTILES, {"n": "count(*)"})
    assert_close(
        collect_sorted_rows(result),
        [
            (name, len(v), *np.quantile(v, [*QUANTILES.values()]))
            for name, v in groups.items()
        ],
    )
    assert result.filter("name = 'crowded'").first().median == np.median(
        groups["crowded"]
    )
    assert ("percentile" in get_physical_plan(result)) == (any_size == "small")

    overall = np.quantile([value for _, value in rows], [*QUANTILES.values()])
    assert_close(
        collect_sorted_rows(
            exact_quantiles(df.selectExpr("0 AS one", "value"), ["one"], QUANTILES)
        ),
        [(0, *overall)],
    )
    assert exact_quantiles(df.limit(0), ["name"], QUANTILES).isEmpty()


def test_lookup_join_is_null_safe_and_broadcasts_only_small_tables(spark, any_size):
    df = create_local_df(spark, [("a",), (None,), (None,), ("c",)], "key string")
    joined = lookup_join(
        df,
        create_local_df(spark, [("a", 1), (None, 2)], "key string, found int"),
        ["key"],
        "left",
    )
    assert ("Broadcast" in get_physical_plan(joined)) == (any_size == "small")
    assert collect_sorted_rows(joined) == [(None, 2), (None, 2), ("a", 1), ("c", None)]


@pytest.fixture
def positions():
    rng = random.Random(2)
    return {
        "hot": sorted(rng.sample(range(-200, 200), 150)),
        "pair": [1, 500],
        "alone": [3],
    }


def make_positions_df(spark, positions):
    return create_local_df(
        spark,
        [(key, pos) for key, values in positions.items() for pos in values],
        "key string, at int",
    )


@pytest.mark.parametrize("n_blocks", ["1", "22", "160"])
def test_next_row_is_found_across_block_boundaries(spark, positions, n_blocks):
    conf = {
        "spark.sql.shuffle.partitions": n_blocks,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        result = with_next_row(make_positions_df(spark, positions), "key", ["at"])
    expected = [
        (key, pos, next_pos)
        for key, values in positions.items()
        for pos, next_pos in zip(values, [*values[1:], None])
    ]
    assert_close(collect_sorted_rows(result, "key", "at", "next.at"), expected)


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_running_totals_carry_across_blocks(spark, positions, block_size):
    totals = with_running_total(
        make_positions_df(spark, positions),
        "key",
        "at",
        f"at div {block_size}",
        amount="at",
    )
    expected = [
        (key, *pair, sum(values))
        for key, values in positions.items()
        for pair in zip(values, accumulate(values))
    ]
    assert_close(
        collect_sorted_rows(totals, "key", "at", "running_total", "total"), expected
    )


@pytest.mark.parametrize(
    "in_blocks",
    [
        lambda df: with_next_row(df, "key", ["id"]),
        lambda df: with_next_row(
            df.selectExpr("key", "key AS at", "xxhash64(id) AS id"), "key", ["at", "id"]
        ),
        lambda df: with_running_total(df, "key", "id", "id div 100"),
    ],
)
def test_skewed_key_is_spread_across_partitions(spark, in_blocks):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = in_blocks(spark.range(20_000).selectExpr("id", "id div 20000 AS key"))
        partition_ids = [
            row.task
            for row in result.selectExpr("*", "spark_partition_id() AS task").collect()
        ]
    assert np.bincount(partition_ids).max() < 20_000 / 4


def test_get_latest_records_drops_older_rows_before_shuffle(spark, positions):
    latest = get_latest_records(make_positions_df(spark, positions), "key", ["at"])
    assert "Partial" in get_physical_plan(latest)
    assert_close(
        collect_sorted_rows(latest),
        [(key, values[-1]) for key, values in positions.items()],
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "numbers")) == 5
    with pytest.raises(TooLargeError, match="More than 4 numbers"):
        collect_bounded(spark.range(5), 4, "numbers")


def test_shared_folder_is_configured_checkpoint_dir(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


def test_settings_are_restored_after_error(spark):
    with pytest.raises(ZeroDivisionError), settings(
        spark, {"spark.sql.shuffle.partitions": "3", "test.key": "x"}
    ):
        run_concurrently(spark, lambda: spark.range(3).count(), lambda: 1 / 0)
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("test.key", None),
    ) == ("8", None)
