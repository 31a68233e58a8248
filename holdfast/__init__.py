"""Customer churn scoring, revenue at risk and retention actions on Apache Spark."""

from holdfast.settings import Period, Run, ScoreModel
from holdfast.sources.extract import Extract
from holdfast.sources.warehouse import Warehouse

__all__ = ["Extract", "Period", "Run", "ScoreModel", "Warehouse"]
