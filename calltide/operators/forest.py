"""Isolation Forests on Spark: subsampling, tree fitting and scoring."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, explode, lit, posexplode, struct

from calltide.config import FEATURES, SEED
from calltide.functions.expressions import compute_once, derive, named
from calltide.models.trees import LEAF, FlattenedForest, grow_trees
from calltide.operators.joins import prepare_lookup
from calltide.session import collect_bounded
from calltide.sources.schemas import SCHEMAS
from calltide.sources.validation import require_columns

NODES_DDL = SCHEMAS["detector_nodes"]
NODE_COLUMNS = ("tree_no", "node_no", "feature", "split_at", "fill_value", "node_rows")
MAX_NODES = 1_000_000
TREES_PER_TASK = 20

_FITTED_NODES_DDL = "tree_no int, node_no int, feature string, split_at double, node_rows int, call_ids array<bigint>"


@dataclass(frozen=True)
class ForestSpec:
    """Forest hyperparameters. The defaults follow the original Isolation Forest paper."""

    n_trees: int = 100
    sample_size: int = 256
    seed: int = SEED


def isolation_score(mean_path: str, expected_path: str) -> str:
    """Build the SQL expression for the isolation score, from 0 to 1. Shorter paths score higher.

    The score is rounded so that ties compare equal.
    """
    return f"round(pow(2, -{mean_path} / {expected_path}), 9)"


def draw_samples(
    calls_df: DataFrame, spec: ForestSpec, keys: Sequence[str] = ()
) -> DataFrame:
    """Draw a uniform sample of calls, without replacement, for each tree in each group.

    ``calls_df`` must have a ``population`` column holding the group size. Random values are hashes
    of the seed and call id, so the samples do not depend on partitioning or task retries.

    Each tree's candidates are Bernoulli-sampled at a rate that keeps the probability of fewer than
    ``sample_size`` candidates below 10^-20. The index of the first tree to select a call follows a
    geometric distribution, so a single hash filters out nearly all calls before the explode.
    """
    expected_candidates = spec.sample_size + 10 * math.sqrt(spec.sample_size) + 100

    def uniform_expr(*salt: str) -> str:
        return f"((shiftrightunsigned(xxhash64({spec.seed}, call_id, {', '.join(salt)}), 12) + 0.5D) / {2**52})"

    first_tree = f"IF(chance >= 1, 0, floor(ln({uniform_expr('0')}) / log1p(-chance)))"
    tree_keys = ", ".join([*keys, "task_no", "tree_no"])
    return (
        derive(calls_df, chance=f"{expected_candidates}D / population")
        .transform(derive, first_tree=first_tree)
        .filter(f"first_tree < {spec.n_trees}")
        .selectExpr(
            "*",
            f"explode(sequence(CAST(first_tree AS INT), {spec.n_trees - 1})) AS tree_no",
        )
        .filter(f"tree_no = first_tree OR {uniform_expr('1', 'tree_no')} < chance")
        .transform(
            derive,
            task_no=f"tree_no div {TREES_PER_TASK}",
            ticket=uniform_expr("2", "tree_no"),
        )
        .repartition(*keys, "task_no")
        .transform(
            derive,
            place=f"row_number() OVER (PARTITION BY {tree_keys} ORDER BY ticket, call_id)",
        )
        .filter(f"place <= {spec.sample_size}")
        .drop("population", "chance", "first_tree", "ticket", "place")
    )


def fit_forests(
    calls_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Mapping[str, str | None],
    spec: ForestSpec,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Fit one forest per group and return one row per node, with ``call_ids`` on the leaves.

    ``calls_df`` must have no missing feature values. ``categorical_cols`` maps each categorical
    column to the category dropped from its one-hot encoding, if any. Only categories present in a
    sample are split candidates, so the cost does not grow with column cardinality.
    """

    def fit_trees(group_key: tuple, samples: pa.Table) -> pa.Table:
        indicators = [
            f"{column}={category}"
            for column, dropped_category in categorical_cols.items()
            for category in sorted(
                set(pc.unique(samples[column]).to_pylist()) - {None, dropped_category}
            )
        ]
        nodes = grow_trees(
            samples,
            [*numeric_cols, *indicators],
            np.random.default_rng([spec.seed, group_key[-1].as_py()]),
        )
        for key, value in zip(keys, group_key):
            nodes = nodes.append_column(key, pa.repeat(value, len(nodes)))
        return nodes

    dtypes = dict(calls_df.dtypes)
    samples_df = draw_samples(
        calls_df.select(
            *keys, "call_id", "population", *numeric_cols, *categorical_cols
        ),
        spec,
        keys,
    )
    schema = ", ".join([_FITTED_NODES_DDL, *(f"{key} {dtypes[key]}" for key in keys)])
    return samples_df.groupBy(*keys, "task_no").applyInArrow(fit_trees, schema)


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest of at most ``MAX_NODES`` nodes. Scoring is row-wise, so it supports streaming."""

    nodes: pa.Table

    @classmethod
    def from_frame(cls, nodes_df: DataFrame) -> IsolationForest:
        """Load a forest from a DataFrame of nodes."""
        table = collect_bounded(
            require_columns(nodes_df, NODE_COLUMNS).select(*NODE_COLUMNS),
            MAX_NODES,
            "forest nodes",
        )
        if not len(table):
            raise ValueError("The forest has no trees")
        return cls(table)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the nodes as a DataFrame."""
        return spark.createDataFrame(self.nodes)

    def with_isolation(self, calls_df: DataFrame) -> DataFrame:
        """Add ``mean_path`` and ``isolation_score``."""
        flat_forest = self._walker

        @arrow_udf("double")
        def mean_path_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(flat_forest.mean_path(pa.Table.from_struct_array(batch)))
                for batch in batches
            )

        paths_df = compute_once(
            calls_df.drop("mean_path"),
            struct(mean_path_udf(self._inputs(calls_df)).alias("mean_path")),
        )
        return derive(
            paths_df,
            isolation_score=isolation_score(
                "mean_path", f"{flat_forest.typical_path}D"
            ),
        )

    def explain(
        self, calls_df: DataFrame, features: Sequence[str] = FEATURES
    ) -> DataFrame:
        """Return each feature's contribution to isolating a call, with one row per call and feature.

        Each split on the call's path credits its feature with ``ln(parent_rows / node_rows)``.
        """
        flat_forest = self._walker

        @arrow_udf("array<bigint>")
        def leaves_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(list(flat_forest.leaves(pa.Table.from_struct_array(batch))))
                for batch in batches
            )

        credits_df = (
            calls_df.select(
                "call_id",
                posexplode(leaves_udf(self._inputs(calls_df))).alias(
                    "tree_index", "leaf_no"
                ),
            )
            .join(
                prepare_lookup(self._leaf_credits(calls_df.sparkSession)),
                ["tree_index", "leaf_no"],
            )
            .select("call_id", "feature", "n_splits", "credit")
        )
        zero_credits_df = calls_df.select(
            "call_id", explode(lit(list(features))), lit(0), lit(0.0)
        )
        share_expr = (
            "coalesce(try_divide(credit, sum(credit) OVER (PARTITION BY call_id)), 0D)"
        )
        return (
            credits_df.union(zero_credits_df)
            .groupBy("call_id", "feature")
            .agg(*named(n_splits="sum(n_splits)", credit="sum(credit)"))
            .select("call_id", "feature", "n_splits", *named(credit_share=share_expr))
        )

    @cached_property
    def _walker(self) -> FlattenedForest:
        return FlattenedForest(self.nodes)

    def _inputs(self, calls_df: DataFrame) -> Column:
        columns = sorted(
            {feature.partition("=")[0] for feature, _ in self._walker.inputs}
        )
        require_columns(calls_df, columns)
        return struct(*columns or [lit(0)])

    def _leaf_credits(self, spark: SparkSession) -> DataFrame:
        """Sum the splits and credit per feature on each root-to-leaf path. Output size scales with the forest."""
        _, tree_index = np.unique(self.nodes["tree_no"], return_inverse=True)
        nodes_df = spark.createDataFrame(
            self.nodes.append_column("tree_index", pa.array(tree_index, pa.int32()))
        )
        parents_df = nodes_df.selectExpr(
            "tree_index",
            "node_no AS parent_no",
            "node_rows AS parent_rows",
            "split_part(feature, '=', 1) AS feature",
        )
        return (
            nodes_df.filter(f"feature = '{LEAF}'")
            .selectExpr(
                "tree_index",
                "node_no AS leaf_no",
                f"explode(sequence(0, {self._walker.max_depth})) AS up",
            )
            .transform(
                derive,
                node_no="shiftright(leaf_no, up)",
                parent_no="shiftright(leaf_no, up + 1)",
            )
            .join(
                nodes_df.select("tree_index", "node_no", "node_rows"),
                ["tree_index", "node_no"],
            )
            .join(parents_df, ["tree_index", "parent_no"])
            .groupBy("tree_index", "leaf_no", "feature")
            .agg(*named(n_splits="count(*)", credit="sum(ln(parent_rows / node_rows))"))
        )
