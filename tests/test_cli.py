"""End-to-end tests for every CLI command."""

import pytest

from holdfast import Warehouse
from holdfast.cli import main
from holdfast.tables import FEATURES
from tests.builders import uid, collect_sorted_values


@pytest.fixture
def holdfast(spark, tmp_path, capsys):
    """Provide a function that runs a command against the test warehouse and returns its output."""

    def run_command(*args, exit_code=0):
        warehouse_args = (
            [] if args[0] == "query" else ["--warehouse", tmp_path / "warehouse"]
        )
        assert (
            main([*map(str, [*args, *warehouse_args]), "--run-date", "2026-06-30"])
            == exit_code
        )
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


def test_workflow_from_seed_data_to_reports(holdfast, spark, tmp_path):
    calendar_args = ("--calendar", "2026-01-01", "2026-12-31")
    holdfast("seed", "--customers", 50)
    assert "RISK" not in holdfast("nightly", "--stop-after", "risk_summary")
    assert "HIGH RISK" in holdfast("nightly", "--resume")
    assert "check 10 failed" in holdfast("check", "--strict", exit_code=1)
    assert "false" not in holdfast("check", "--strict", *calendar_args)
    assert "|50 " in holdfast(
        "sql", "SELECT sum(customer_count) FROM executive_churn_dashboard"
    )
    assert "retention_offers" in holdfast("timings")
    assert "control" in holdfast("experiment", "summer offers")
    assert "z_score" in holdfast("experiment-results", "summer offers")
    assert "|50 " in holdfast("query", "headline_kpis", tmp_path / "warehouse")

    holdfast("export", tmp_path / "reports")
    reports = sorted(
        path.parent.name for path in (tmp_path / "reports").glob("*/*.csv")
    )
    assert reports == ["at_risk_customers", "executive_summary", "intervention_queue"]

    holdfast("nightly-gated", "--weights", 0, 0, 0, *calendar_args)
    features_df = Warehouse(spark, str(tmp_path / "warehouse")).read(FEATURES)
    assert set(collect_sorted_values(features_df, "churn_risk_score")) == {0}
    assert FEATURES.name in holdfast("unlisted")


def test_workflow_from_ingestion_to_model_training(holdfast, tmp_path, odd_dir):
    input_args = ("--input", odd_dir)
    assert "malformed" in holdfast("stage-lines", "--source", odd_dir, *input_args)
    (tmp_path / "one.csv").write_text(f"{uid(5000)},,,,,")
    assert "staged" in holdfast(
        "stage-files", "raw_customer_activity", tmp_path / "one.csv"
    )
    assert "loaded" in holdfast("load")
    assert "inserted" in holdfast("upsert-tickets", *input_args)
    assert "new_escalations" in holdfast("load-and-score", *input_args)
    assert "bad_rows" in holdfast("load-deliveries", *input_args)
    holdfast("add-months", "2028-01-01")
    assert "first_outcome" in holdfast("replay", "raw_transactions")
    holdfast("update-statuses", *input_args)
    holdfast("store-by-month")
    assert "new_amount" in holdfast("restate-payments", *input_args)
    holdfast("apply-changes", *input_args)
    assert "waiting_actions" in holdfast(
        "run-night", *input_args, "--until", "2026-06-20"
    )
    assert "HIGH RISK" in holdfast(
        "publish-dashboard", "--view", "dashboard_of_the_command"
    )
    holdfast("stream", "engagement", *input_args)
    assert "inactivity_days" in holdfast("merge-totals", 1, *input_args)
    holdfast("backfill")
    assert "intercept" in holdfast("learn")
    assert "check 5 failed" in holdfast("nightly-gated", exit_code=1)


def test_query_writes_full_result_to_output_path(holdfast, spark, tmp_path, odd_dir):
    holdfast("query", "risk_summary", odd_dir, "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 60
