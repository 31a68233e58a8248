"""Expose the executive dashboard at a stable name and path for consumers without this library.

Each time features are committed, the aggregated dashboard rows are written as a new single-line
JSON file in `<warehouse>/dashboard`. The file with the highest `edition` is the current version,
and a permanent view in the Spark catalog selects it using plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.frames import create_empty_df
from holdfast.operators.reports import executive_dashboard
from holdfast.sources.files import escape_glob
from holdfast.sources.warehouse import Transaction, Warehouse
from holdfast.tables import FEATURES

DASHBOARD_VIEW = "executive_churn_dashboard"

_VERSION_KEY = "dashboard/edition"


def set_up_dashboard(warehouse: Warehouse, view_name: str = DASHBOARD_VIEW) -> None:
    """Enable dashboard publishing and create the view `view_name` over the dashboard files."""
    with warehouse.change() as txn:
        _write_version(txn, txn.read(FEATURES))
    band_schema = executive_dashboard(
        create_empty_df(warehouse.spark, FEATURES)
    ).schema.simpleString()
    warehouse.spark.sql(f"""CREATE OR REPLACE VIEW {view_name} AS
            SELECT inline(bands) FROM (
                SELECT max_by(file.bands, file.edition) AS bands FROM (
                    SELECT from_json(value, 'edition bigint, bands array<{band_schema}>') AS file
                    FROM text.`{escape_glob(dashboard_folder(warehouse))}`))""")


def dashboard_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/dashboard"


def refresh_dashboard(txn: Transaction, features: DataFrame) -> None:
    """Refresh the dashboard from `features` when `txn` commits, if the dashboard is enabled."""
    if txn.mark(_VERSION_KEY):
        _write_version(txn, features)


def announce(warehouse: Warehouse) -> None:
    """Write the JSON file for the committed dashboard version, unless it already exists."""
    if version := warehouse.snapshot().mark(_VERSION_KEY):
        filename = f"{version['number']:08d}.json"
        warehouse.files.create_text(
            dashboard_folder(warehouse), filename, version["content"]
        )


def _write_version(txn: Transaction, features: DataFrame) -> None:
    """Stage a new version to commit with the features, so a resumed job can write its file."""
    version_number = 1 + (txn.mark(_VERSION_KEY) or {"number": 0})["number"]
    json_expr = f"to_json(named_struct('edition', {version_number}, 'bands', collect_list(struct(*))))"
    content = executive_dashboard(features).selectExpr(json_expr).first()[0]
    txn.set_mark(_VERSION_KEY, {"number": version_number, "content": content})
    txn.afterwards = announce
