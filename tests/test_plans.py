"""Test the plans on the test datasets, against reference SQL where available and with property checks otherwise."""

import math
from concurrent.futures import ThreadPoolExecutor, wait

import numpy as np
import pandas as pd
import pytest

from calltide.config import METRICS
from calltide.operators import joins
from calltide.operators.incidents import match_incidents
from calltide.plans import (
    detection,
    ingestion,
    investigation,
    rehearsal,
    reports,
    sentiment,
    sql,
)
from calltide.plans.centre import CallCentreContext
from calltide.plans.index import all_plans
from calltide.sources.rehearsal import HANDLING_TIERS
from tests.support import (
    DuckDbRunner,
    assert_same_rows,
    get_data_folder,
    exchanged_columns,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.textbook_forest import build_feature_matrix, reference_isolation_scores

PLANS_WITH_SQL = {
    name: plan for name, plan in all_plans().items() if sql.has_query(name)
}


@pytest.fixture(scope="module")
def folder():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="module")
def plain(folder):
    return DuckDbRunner(folder)


@pytest.fixture(scope="module")
def flagged(plain):
    """Return the calls with their scores and the stored forest's anomaly flags, computed by the reference SQL."""
    return plain.result("flagged_calls").to_pandas()


@pytest.fixture(scope="module")
def runs(spark, folder):
    """Run every plan in a background thread pool and map it to a future of its DataFrame and Arrow table."""

    def run_plan(plan):
        result_df = plan(spark.newSession(), folder)
        return result_df, result_df.toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        plan: pool.submit(run_plan, plan)
        for plan in (PLANS_WITH_SQL | all_plans()).values()
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def result_of(runs):
    return lambda plan: runs[plan].result()[1].to_pandas()


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(runs, plain, name):
    result_df, rows = runs[PLANS_WITH_SQL[name]].result()
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
    assert_same_rows(rows, plain.result(name))


@pytest.mark.parametrize("plan", [sentiment.batch_sentiment, detection.iforest_predict])
def test_batch_scores_and_predictions_cover_every_call(spark, folder, plan):
    assert collect_sorted_rows(plan(spark, folder), "call_id") == collect_sorted_rows(
        CallCentreContext(spark, folder)["calls"], "call_id"
    )


def test_scoring_is_single_pass_without_shuffle(spark, folder):
    physical_plan = get_physical_plan(sentiment.sentiment_trajectory(spark, folder))
    assert (
        "Exchange" not in physical_plan
        and "ReadSchema: struct<call_id:bigint,summary:string>" in physical_plan
    )


@pytest.mark.parametrize(
    "plan",
    [
        investigation.masked_distress,
        investigation.emerging_issues,
        reports.survey_sentiment_agreement,
    ],
)
def test_score_filter_does_not_reevaluate_model_udf(spark, folder, plan):
    assert get_physical_plan(plan(spark, folder)).count("ArrowEvalPython") == 1


def test_rating_filter_is_pushed_down_to_scan(spark, folder):
    assert "GreaterThanOrEqual(nps,9)" in get_physical_plan(
        investigation.masked_distress(spark, folder)
    )


def test_recent_anomalies_pushes_down_call_id_filter(spark, folder):
    assert "PushedFilters: [In(call_id" in get_physical_plan(
        reports.recent_anomalies(spark, folder)
    )


@pytest.mark.parametrize(
    "plan",
    [
        investigation.anomaly_evidence,
        investigation.member_outreach,
        investigation.tone_text_discrepancies,
        sentiment.sentiment_arc,
        ingestion.duplicate_calls,
        ingestion.reconcile_feeds,
    ],
)
def test_transcripts_are_not_shuffled_when_broadcast_is_disabled(
    spark, runs, monkeypatch, plan
):
    wait(runs.values())
    session, captured_dfs = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    original_checkpoint = type(spark.range(0)).checkpoint

    def capture_checkpoint(df):
        captured_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", capture_checkpoint)
    monkeypatch.setattr(
        CallCentreContext, "publish", lambda ctx, df, name: capture_checkpoint(df)
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    captured_dfs.append(plan(session, get_data_folder("sf0.001")))
    shuffled_columns = set().union(*map(exchanged_columns, captured_dfs))
    assert shuffled_columns and not shuffled_columns & {"summary", "utterance"}


def test_scan_limit_returns_distinct_subset_of_full_scan(spark, folder):
    limited_rows = collect_sorted_rows(ingestion.scan_limit(spark, folder))
    assert len(set(limited_rows)) == len(limited_rows) == 1000 and set(
        limited_rows
    ) < set(collect_sorted_rows(ingestion.scan_table(spark, folder)))


def is_within_rank_error(value, sorted_values, probability, error):
    low = math.floor((probability - error) * len(sorted_values))
    high = math.ceil((probability + error) * len(sorted_values)) + 1
    return (
        sorted_values[max(low, 1) - 1] - 1e-9
        <= value
        <= sorted_values[min(high, len(sorted_values)) - 1] + 1e-9
    )


def test_approx_quartiles_are_within_rank_error(result_of, flagged):
    groups = (
        flagged.melt("call_hour", list(METRICS), "metric")
        .dropna()
        .groupby(["call_hour", "metric"])["value"]
    )
    result = result_of(reports.approx_distribution_by_hour)
    assert len(result) == groups.ngroups
    for row in result.itertuples():
        sorted_values = sorted(groups.get_group((row.call_hour, row.metric)))
        assert (row.n_values, row.min_value, row.max_value) == pytest.approx(
            (len(sorted_values), sorted_values[0], sorted_values[-1])
        )
        for probability, quartile in {
            0.25: row.q1,
            0.5: row.median_value,
            0.75: row.q3,
        }.items():
            assert is_within_rank_error(quartile, sorted_values, probability, 0.01)


def test_approx_thresholds_report_exact_counts(result_of, flagged):
    sorted_scores = np.sort(flagged["isolation_score"])
    result = result_of(detection.approx_anomaly_thresholds)
    assert list(result["per_mille"]) == [5, 10, 20, 50]
    for row in result.itertuples():
        assert is_within_rank_error(
            row.threshold, sorted_scores, 1 - row.per_mille / 1000, 0.001
        )
        assert (row.n_calls, row.n_flagged) == (
            len(sorted_scores),
            (sorted_scores > row.threshold + 1e-12).sum(),
        )


def test_approx_member_counts_are_within_tolerance(result_of, flagged):
    negative_calls = (
        flagged.query("is_negative")
        .dropna(subset=["member_number", "datetime_stamp"])
        .fillna({"app_tag": ""})
    )
    result = result_of(reports.approx_affected_members).fillna({"app_tag": ""})
    assert result["n_calls"].sum() == len(negative_calls)
    for row in result.itertuples():
        topic_calls = negative_calls[negative_calls["app_tag"] == row.app_tag]
        members = topic_calls["member_number"]
        dates = topic_calls["datetime_stamp"].dt.date
        exact_counts = [
            members[dates == row.call_date].nunique(),
            members[dates <= row.call_date].nunique(),
        ]
        assert [row.n_members, row.members_to_date] == pytest.approx(
            exact_counts, rel=0.05, abs=2
        )


def test_scatter_sample_keeps_all_anomalies_and_is_unbiased(result_of, flagged):
    calls = flagged.fillna({"app_tag": ""})
    points = result_of(reports.scatter_sample).fillna({"app_tag": ""})
    normal = calls.query("anomaly_flag == 0")
    sampled = points.query("anomaly_flag == 0")
    assert set(points.query("anomaly_flag == 1")["call_id"]) == set(
        calls.query("anomaly_flag == 1")["call_id"]
    )
    assert dict(sampled.groupby("app_tag")["call_id"].nunique()) == dict(
        normal.groupby("app_tag").size().clip(upper=50)
    )
    assert dict(points.groupby("app_tag")["weight"].sum()) == pytest.approx(
        dict(calls.groupby("app_tag").size())
    )
    percentile_ranks = normal.groupby("app_tag")["call_id"].rank(pct=True)
    assert percentile_ranks[
        normal["call_id"].isin(sampled["call_id"])
    ].mean() == pytest.approx(0.5, abs=0.06)


def assert_close_to_reference(scores, features, max_difference, min_rank_correlation):
    features = features.sort_index()
    expected = pd.Series(
        reference_isolation_scores(features.to_numpy(), n_trees=1000), features.index
    )
    assert (scores - expected).abs().mean() <= max_difference
    assert scores.rank().corr(expected.rank()) >= min_rank_correlation


def test_fitted_forest_flags_top_one_percent_and_matches_reference(result_of, flagged):
    result = result_of(detection.detect_anomalies).set_index("call_id")
    scores = result["isolation_score"]
    assert list(result["anomaly_score"]) == pytest.approx(
        list(scores.quantile(0.99) - scores), abs=1e-12
    )
    assert (
        result["anomaly_flag"].sum()
        == (result["anomaly_score"] < 0).sum()
        == len(flagged) // 100
    )
    assert_close_to_reference(
        scores,
        build_feature_matrix(flagged),
        max_difference=0.02,
        min_rank_correlation=0.8,
    )


def test_saved_forest_has_full_size_samples_of_input_calls(result_of, flagged):
    nodes = result_of(detection.iforest_fit)
    assert nodes.query("node_no == 1").set_index("tree_no")[
        "node_rows"
    ].to_dict() == dict.fromkeys(range(100), 256)
    sampled_ids = np.concatenate(list(nodes["call_ids"]))
    assert len(sampled_ids) == 25_600 and set(sampled_ids) <= set(flagged["call_id"])


def test_explore_anomalies_is_consistent_with_detect_anomalies(result_of, flagged):
    calls = flagged[["call_id", *METRICS]].merge(result_of(detection.detect_anomalies))
    report = result_of(detection.explore_anomalies)
    overall = report.query("dimension == 'all'").set_index("metric")
    means = calls.groupby("anomaly_flag")[list(METRICS)].mean()
    assert overall["flagged_mean"].to_dict() == pytest.approx(means.loc[1].to_dict())
    assert overall["normal_mean"].to_dict() == pytest.approx(means.loc[0].to_dict())
    by_topic = report.query("dimension == 'topic'").groupby("metric")["n_values"].sum()
    assert (
        by_topic.to_dict()
        == overall["n_values"].to_dict()
        == calls[list(METRICS)].count().to_dict()
    )


def test_new_calls_are_flagged_using_historical_threshold(result_of, plain):
    history = result_of(detection.detect_anomalies)
    result = result_of(detection.detect_new_calls)
    inserted = plain.result("upsert_calls").to_pandas().query("outcome == 'inserted'")
    assert sorted(result["call_id"]) == sorted(inserted["call_id"])
    assert list(result["threshold"].unique()) == pytest.approx(
        [history["isolation_score"].quantile(0.99)]
    )
    assert (
        result["anomaly_flag"] == (result["isolation_score"] > result["threshold"])
    ).all()


def test_topics_meeting_minimum_size_get_separate_thresholds(result_of, flagged):
    result = result_of(detection.detect_anomalies_by_topic)
    scores_by_topic = result.groupby("app_tag", dropna=False)["isolation_score"]
    assert sorted(result["call_id"]) == sorted(flagged["call_id"])
    assert (result["topic_calls"] == scores_by_topic.transform("size")).all()
    assert (result["isolation_score"].isna() == (result["topic_calls"] < 30)).all()
    assert (
        result["anomaly_flag"]
        == (result["isolation_score"] > scores_by_topic.transform("quantile", 0.99))
    ).all()


def test_incident_drill_is_detected_as_emerging_issue(result_of, plain):
    result = result_of(detection.incident_drill).set_index("is_incident")
    expected = (
        plain.result("incident_recall")
        .to_pandas()
        .set_index("detector")
        .loc["emerging"]
    )
    assert result["n_emerging"].to_dict() == {
        True: expected["true_pos"],
        False: expected["false_pos"],
    }
    assert result["n_emerging"][True] > 0
    assert result["n_flagged"].sum() <= math.ceil(result["n_calls"].sum() / 100)


def test_cluster_tiers_are_ordered_by_mean_rating(result_of, flagged):
    tiers = result_of(investigation.cluster_distressed_calls).merge(flagged)
    assert len(tiers) == len(
        flagged.query("1 <= nps <= 10 and 1 <= ncr <= 10 and first_polarity < 0")
    )
    assert list(tiers.groupby("tier")["ncr"].mean().sort_values().index) == [0, 1, 2]


def test_discovered_issues_include_known_incidents(result_of, plain, flagged):
    issues = result_of(investigation.discover_issue_themes)
    mentions = plain.result("incident_keywords").to_pandas()
    assert issues["n_calls"].sum() == flagged["is_negative"].sum()
    sample_ids = np.concatenate(
        list(issues.query("kind == 'surging'")["sample_call_ids"])
    )
    assert set(mentions[mentions["call_id"].isin(sample_ids)]["incident_id"]) == set(
        mentions["incident_id"]
    )


def test_each_incident_maps_to_one_issue_and_boilerplate_is_ignored(spark):
    ctx = CallCentreContext(spark, get_data_folder("sf0.1"))
    issues = (
        investigation.discover_issue_themes(spark, ctx.folder)
        .toPandas()
        .query("kind != 'other'")
    )
    distressed_df = ctx.scored().where("average_polarity < 0")
    incidents_df = ctx["incidents"]
    matches = (
        match_incidents(distressed_df, incidents_df)
        .select("incident_id", "call_id")
        .toPandas()
    )
    texts = distressed_df.selectExpr("lower(summary) AS text").toPandas()["text"]
    keywords = dict(incidents_df.select("incident_id", "keywords").collect())
    for incident_id, call_ids in matches.groupby("incident_id")["call_id"]:
        (issue_size,) = issues[
            [
                call_ids.isin(sample_ids).any()
                for sample_ids in issues["sample_call_ids"]
            ]
        ]["n_calls"]
        n_keyword_matches = sum(
            any(word.lower() in text for word in keywords[incident_id])
            for text in texts
        )
        assert 0.8 * len(call_ids) <= issue_size <= n_keyword_matches
    assert issues["phrases"].str[:3].explode().is_unique
    assert not {"nobody told", "really frustrated", "mistake bye"} & set(
        issues["issue"]
    )


def test_generated_calls_follow_daily_volume_profile(result_of, flagged):
    calls = result_of(rehearsal.generate_calls)
    hours = calls["datetime_stamp"].dt.hour + calls["datetime_stamp"].dt.minute / 60
    assert (
        calls["call_id"].nunique() == len(flagged)
        and not calls["call_id"].isin(flagged["call_id"]).any()
    )
    assert calls["member_number"].str.fullmatch(r"\d{8}").all()
    shares = [
        hours.between(start, end, "left").mean()
        for start, end in [(8, 20), (9, 10.5), (12, 13)]
    ]
    assert shares == pytest.approx([1, 0.4, 0.2], abs=0.03)


@pytest.mark.parametrize(("size", "n_calls"), [("sf0.001", 90), ("sf0.1", 300)])
def test_generated_incident_has_three_equal_tiers(spark, size, n_calls):
    calls = rehearsal.generate_incident(spark, get_data_folder(size)).toPandas()
    assert len(calls) == n_calls and calls["summary"].nunique() > 60
    assert (
        calls["summary"].str.contains("kidney dialysis").all()
        and calls["call_id"].is_unique
    )
    assert calls["datetime_stamp"].dt.hour.between(10, 13).all()
    for tier in HANDLING_TIERS:
        tier_calls = calls[
            calls["nps"].between(tier.lowest_rating, tier.highest_rating)
        ]
        assert (len(tier_calls), tier_calls["agent_id"].nunique()) == (
            len(calls) / 3,
            tier.n_agents,
        )
