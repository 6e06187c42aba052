import numpy as np
import pytest

from calltide.config import METRICS
from calltide.operators.drift import feature_drift
from calltide.operators.features import (
    encode,
    fit_categorical,
    fit_numeric,
    select_features,
    standardize,
)
from calltide.session import create_local_df
from calltide.sources.validation import MissingColumnsError
from tests.support import (
    assert_close,
    at,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)


def test_numeric_features_are_median_imputed_then_standardized(spark, any_size):
    rows = [
        (0, 1.0, 0.1, None),
        (1, 2.0, 0.1, None),
        (2, 4.0, None, None),
        (3, 99.0, 0.1, None),
    ]
    rows += [(4, None, 0.1, None), (5, float("nan"), 0.1, None)]
    calls = create_local_df(
        spark, rows, "id int, varied double, constant double, absent int"
    )
    fitted = fit_numeric(calls, len(rows), ["varied", "constant", "absent"])

    imputed = np.array([1, 2, 4, 99, 3, 3])
    expected = [
        (row_id, z, 0.0, 0.0)
        for row_id, z in enumerate((imputed - imputed.mean()) / imputed.std())
    ]
    assert_close(
        collect_sorted_rows(
            standardize(calls, fitted), "id", "varied_z", "constant_z", "absent_z"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("seen", "vectors"),
    [
        ([None], {None: [], "new": []}),
        (["a"], {"a": [1.0], None: [1.0], "new": [0.0]}),
        (["b", "a"], {"a": [0.0], "b": [1.0], None: [0.0], "new": [0.0]}),
        (
            ["a", "a ", "a ", "B"],
            {"B": [1.0, 0.0, 0.0], "a": [0.0, 1.0, 0.0], None: [0.0, 0.0, 1.0]},
        ),
        (
            ["😀", "～", "'\\\""],
            {"'\\\"": [1.0, 0.0, 0.0], "～": [0.0, 1.0, 0.0], "😀": [0.0, 0.0, 1.0]},
        ),
    ],
)
def test_one_hot_encoding(spark, seen, vectors):
    fitted = fit_categorical(
        create_local_df(spark, [(tag,) for tag in seen], "tag string"), ["tag"]
    )
    assert (
        dict(
            collect_sorted_rows(
                encode(
                    create_local_df(spark, [(tag,) for tag in vectors], "tag string"),
                    fitted,
                )
            )
        )
        == vectors
    )


def test_high_cardinality_categories_are_not_inlined_in_query_plan(spark, any_size):
    calls = spark.range(5000).selectExpr("format_string('tag%04d', id) AS tag")
    encoded_df = encode(
        calls.filter("tag = 'tag4998'"), fit_categorical(calls, ["tag"])
    )
    assert collect_sorted_rows(encoded_df, "tag_vector") == [
        ([0.0] * 4998 + [1.0, 0.0],)
    ]
    assert "tag0001" not in get_physical_plan(encoded_df)


def test_select_features_requires_score_columns(spark):
    with pytest.raises(
        MissingColumnsError, match="average_score, first_chunk_score, last_chunk_score"
    ):
        select_features(make_df(spark, "calls", []))


def test_drift_equals_exact_ks_statistic_against_all_prior_days(spark, any_size):
    rng = np.random.default_rng(3)
    scores_by_day = {
        -400: rng.random(1),
        0: rng.random(300),
        1: rng.random(200) ** 2,
        5: rng.integers(0, 3, 90) / 2,
    }
    rows = [
        {"datetime_stamp": at(days=day), "average_score": value}
        for day in scores_by_day
        for value in scores_by_day[day]
    ]
    ddl = ", ".join(
        ["datetime_stamp timestamp_ntz", *(f"{metric} double" for metric in METRICS)]
    )

    expected, baseline = [], np.array([])
    for day, values in scores_by_day.items():
        cdf_diffs = [
            abs((values <= x).mean() - (baseline <= x).mean())
            for x in [*values, *baseline]
            if len(baseline)
        ]
        expected.append(
            (
                at(days=day).date(),
                "average_score",
                len(values),
                len(baseline),
                max(cdf_diffs, default=None),
            )
        )
        baseline = np.append(baseline, values)
    assert_close(
        collect_sorted_rows(
            feature_drift(make_df(spark, ddl, [*rows, {"average_score": 5.0}]))
        ),
        expected,
    )
