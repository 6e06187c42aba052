from calltide.cli import main
from calltide.jobs.cycle import FEEDS
from calltide.sources.catalog import read_table
from tests.support import get_data_folder, collect_sorted_rows


def test_list_command_prints_plans(capsys):
    main(["list"])
    assert "emerging_issues" in capsys.readouterr().out


def test_run_command_accepts_relative_path(spark, tmp_path, monkeypatch):
    monkeypatch.chdir(get_data_folder(""))
    main(["run", "scan_table", "sf0.001", "--output", str(tmp_path / "result")])
    calls = spark.read.parquet(get_data_folder("sf0.001/calls.parquet"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result"))
    ) == collect_sorted_rows(calls)


def test_end_to_end_from_catalog_tables_to_reports_and_monitor(spark, schema, tmp_path):
    def run_cli(*command):
        main([*command, "--schema", schema])

    def load_table(name):
        return read_table(spark, name, schema)

    for name in (*FEEDS, "agents", "model_versions", "model_weights"):
        spark.read.parquet(
            get_data_folder(f"sf0.001/{name}.parquet")
        ).write.saveAsTable(f"{schema}.{name}")
    run_cli("score", "--polarities")
    polarities = collect_sorted_rows(
        load_table("scored_calls"), "call_id", "average_polarity"
    )
    run_cli("rollback")
    assert (
        collect_sorted_rows(load_table("scored_calls"), "call_id", "average_polarity")
        != polarities
    )

    run_cli("detect", "--reports", "--contamination", "0.1")
    run_cli("dashboards")
    assert collect_sorted_rows(
        load_table("anomaly_dashboard").filter("dimension = 'all'"),
        "n_calls",
        "n_anomalies",
    ) == [(250, 25)]
    for report in (
        "summary_by_flag",
        "distribution_by_topic",
        "distribution_by_hour",
        "recent_anomalies",
    ):
        assert not load_table(report).isEmpty()

    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "calls.jsonl").write_text(
        '{"CallId": 1, "AppTag": "Complaint"}'
    )
    run_cli("fit")
    run_cli(
        "monitor", str(tmp_path / "inbox"), "--progress", str(tmp_path / "progress")
    )
    assert collect_sorted_rows(
        load_table("monitor_dashboard"), "app_tag", "n_calls"
    ) == [("Complaint", 1)]

    run_cli("correct")
    run_cli("surveys")
    run_cli("cycle", "--until", "2030-01-01")
    merged_columns = ("call_id", "summary", "nps", "response_id", "num_chunks")
    assert collect_sorted_rows(
        load_table("current_calls"), *merged_columns
    ) == collect_sorted_rows(load_table("scored_calls"), *merged_columns)
