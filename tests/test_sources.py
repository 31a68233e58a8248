"""Tests for input formats, CSV reports and the shared working directory."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from holdfast import Extract
from holdfast.plans import exports
from holdfast.sources.csv_report import read_report
from holdfast.sources.extract import FORMATS
from holdfast.sources.workspace import materialize, scratch_table, shared_folder
from holdfast.tables import ACTIONS, FEATURES, RAW_PAYMENTS
from tests.builders import days_ago, create_df, collect_sorted_rows, uid, write_table


@pytest.mark.parametrize("format_name", FORMATS)
def test_every_format_is_read_with_declared_schema(spark, tmp_path, format_name):
    payment = {
        "transaction_id": uid(1),
        "transaction_date": days_ago(3),
        "amount": Decimal("12.50"),
        "subscription_type": 'Basic, "legacy"\nplan',
        "created_at": datetime(2026, 6, 27, 8, 30),
    }
    source_df = create_df(spark, RAW_PAYMENTS, [payment, {"customer_id": uid(2)}])
    extract = Extract(spark, str(tmp_path), format_name)
    source_df.write.save(
        extract.path(RAW_PAYMENTS), format_name, header=True, escape='"'
    )
    assert extract.read(RAW_PAYMENTS).dtypes == source_df.dtypes
    assert collect_sorted_rows(extract.read(RAW_PAYMENTS)) == collect_sorted_rows(
        source_df
    )


def test_file_listing_changes_only_when_files_change(spark, tmp_path):
    extract = Extract(spark, str(tmp_path))
    write_table(tmp_path, RAW_PAYMENTS, [{}])
    initial_listing = collect_sorted_rows(extract.files(RAW_PAYMENTS))
    assert collect_sorted_rows(extract.files(RAW_PAYMENTS)) == initial_listing
    write_table(tmp_path, RAW_PAYMENTS, [{}])
    assert collect_sorted_rows(extract.files(RAW_PAYMENTS)) != initial_listing


def read_csv_reports(report_dir):
    return [path.read_bytes().decode() for path in sorted(report_dir.glob("*.csv"))]


def test_summary_export_has_header_two_decimals_and_largest_exposure_first(
    spark, tmp_path
):
    features = [
        {
            "risk_level": band,
            "churn_risk_score": Decimal(score),
            "avg_monthly_spend": Decimal(spend),
        }
        for band, score, spend in (
            ("HIGH RISK", 90, 5),
            ("LOW RISK", 1, 20),
            ("LOW RISK", 2, 30),
        )
    ]
    exports.export_executive_summary(
        create_df(spark, FEATURES, features), str(tmp_path / "report")
    )
    assert read_csv_reports(tmp_path / "report") == [
        "risk_level,customers,avg_score,monthly_exposure,annual_exposure\n"
        "LOW RISK,2,1.50,50.00,600.00\n"
        "HIGH RISK,1,90.00,5.00,60.00\n"
    ]


def test_work_list_export_preserves_values_and_order_across_files(
    spark, tmp_path, session_settings
):
    edge_cases = [None, "", " ", " a ", '"', '""', "a,b", "\\", "#", "\\N", "😀"]
    edge_cases += ["a\nb", "a\r\nb", "a\rb"]
    actions = [
        {
            "customer_id": value or "",
            "intervention_type": value,
            "intervention_status": "OPEN",
            "created_at": datetime(2026, 3, 29, 2, 30, microsecond=index),
        }
        for index, value in enumerate(edge_cases * 3)
    ]
    queue = create_df(spark, ACTIONS, actions)
    with session_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        exports.export_work_list(queue, str(tmp_path / "report"))

    files = read_csv_reports(tmp_path / "report")
    assert len(files) > 1 and '1,"",,,OPEN,2026-03-29 02:30:00.000000\n' in files[0]
    report = read_report(spark, exports.WORK_LIST, str(tmp_path / "report"))
    assert collect_sorted_rows(report) == collect_sorted_rows(
        queue, *exports.WORK_LIST.columns, "intervention_id"
    )


def test_materialize_writes_to_shared_directory(spark):
    materialized_df = materialize(spark.range(3), "test")
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_table_cleans_up_only_its_own_directory(spark):
    other_df = materialize(spark.range(3), "test")
    with pytest.raises(InterruptedError), scratch_table(
        spark.range(5), "test"
    ) as scratch_df:
        scratch_dir = Path(urlparse(scratch_df.inputFiles()[0]).path).parent
        assert scratch_dir.exists() and scratch_df.count() == 5
        raise InterruptedError
    assert not scratch_dir.exists() and other_df.count() == 3


def make_stub_session(master, checkpoint_dir):
    """Return a minimal SparkSession stub for testing `shared_folder`."""
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: recorded_dirs[-1] if recorded_dirs else None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_checkpoint_dir_is_required_except_in_local_mode():
    assert (
        shared_folder(make_stub_session("yarn", "hdfs://cluster/shared/"))
        == "hdfs://cluster/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", None))
    local_session = make_stub_session("local[2]", None)
    assert shared_folder(local_session) == shared_folder(local_session)
