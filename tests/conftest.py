import os
import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from holdfast import Extract, Warehouse
from holdfast.operators.skew import HOT_ROWS_SETTING
from holdfast.session import create_session
from tests import odd_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        "holdfast-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_rows():
    return odd_tables.generate_input_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_rows):
    return odd_tables.write_input_tables(tmp_path_factory.mktemp("odd"), odd_rows)


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse whose path Spark could mistake for a partition directory."""
    return Warehouse(spark, str(tmp_path / "stage=test run" / "warehouse"))


@pytest.fixture
def odd_warehouse(spark, tmp_path, odd_dir):
    """A warehouse seeded with the edge-case tables."""
    return Warehouse(spark, str(tmp_path / "warehouse"), source=odd_dir)


@pytest.fixture
def inbox(spark, tmp_path):
    """An extract over a landing directory where tests write input files."""
    return Extract(spark, str(tmp_path / "inbox"))


@pytest.fixture
def session_settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(settings):
        original_conf = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def as_if_large(session_settings):
    """Force large-table plans on small tables: isolate hot keys and disable auto-broadcast."""
    with session_settings(
        {HOT_ROWS_SETTING: "3", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture
def scanned(spark, session_settings, monkeypatch):
    """Yield a list that records the table name for each input scan in a write or collect."""
    scanned_tables = []

    def spy_on_action(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def record_scans(self, *args, **kwargs):
            plan = get_df(self)._jdf.queryExecution().sparkPlan().toString()
            scanned_tables.extend(
                re.findall(r"InMemoryFileIndex\S* paths\)\[\S*/(\w+)\.parquet\]", plan)
            )
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, record_scans)

    spy_on_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    spy_on_action(type(spark.range(0)), "collect", lambda df: df)
    with session_settings({"spark.sql.maxMetadataStringLength": "1000"}):
        yield scanned_tables
