"""Train, persist and apply the ML models."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from holdfast.frames import bloom_prefilter
from holdfast.learning import offers, regression, weights
from holdfast.learning.outcomes import build_churn_outcomes, get_latest_cutoff
from holdfast.operators.experiments import build_historical_trials
from holdfast.operators.scoring import score_customers
from holdfast.operators.signals import Facts, summarize
from holdfast.plans.queue import read_queue
from holdfast.schema import CheckConstraint, Field, Table, text, uuid
from holdfast.settings import Run
from holdfast.sources.extract import TableSource
from holdfast.sources.warehouse import Transaction, Warehouse
from holdfast.sources.workspace import scratch_table

SCORE_WEIGHTS = Table(
    "learned_score_weights",
    (Field("cutoff", "date"), text("term"), Field("weight", "double")),
)
LEARNED_REVENUE_AT_RISK = Table(
    "learned_revenue_at_risk",
    (
        uuid("customer_id"),
        Field("avg_monthly_spend", "decimal(12,2)"),
        Field("churn_probability", "double"),
        Field("expected_monthly_loss", "double"),
    ),
    checks=(CheckConstraint.between("churn_probability", 0, 1),),
)
RECOMMENDED_OFFERS = Table(
    "recommended_offers",
    (
        uuid("customer_id"),
        text("risk_level", 50),
        text("rule_offer", 255),
        text("best_offer", 255),
        Field("return_chance", "double"),
        Field("uplift", "double"),
        Field("expected_monthly_gain", "double"),
    ),
)


def train_churn_model(warehouse: Warehouse, cutoff: date, run: Run) -> bool:
    """Train the churn model on outcomes after `cutoff` and register it as the current model.

    Returns False and keeps the previous model if the training data is missing either class.
    """
    with warehouse.change() as txn:
        with scratch_table(
            build_churn_outcomes(txn, cutoff, run), "outcomes"
        ) as outcomes:
            model = regression.train(outcomes)
        if model is None:
            return False
        _store_model(warehouse, txn, "churn", model, cutoff)
    return True


def load_churn_model(warehouse: Warehouse) -> LogisticRegressionModel | None:
    """Load the current churn model, or return None if none has been trained."""
    return _load_model(warehouse, "churn")


def store_learned_revenue_at_risk(warehouse: Warehouse, run: Run) -> DataFrame:
    """Refit score weights on the latest outcomes and store current revenue at risk per customer."""
    cutoff = get_latest_cutoff(run.as_of)
    with warehouse.change() as txn:
        fitted = weights.fit_weights(build_churn_outcomes(txn, cutoff, run))
        weights_df = weights.weights_to_df(warehouse.spark, fitted)
        txn.replace(SCORE_WEIGHTS, weights_df.withColumn("cutoff", lit(cutoff)))
        summary = summarize(txn, run)
        return txn.replace(
            LEARNED_REVENUE_AT_RISK, weights.predict_expected_loss(summary, fitted)
        )


def offer_trials(tables: TableSource, run: Run) -> DataFrame:
    """Return past executed and withheld offers with their point-in-time signals and outcomes."""
    facts = Facts.read(tables)
    queue = read_queue(tables)
    trials = build_historical_trials(queue, facts.sessions, run.as_of)
    history = Facts(*(bloom_prefilter(df, queue, "customer_id") for df in facts))
    return offers.with_signals_at_action(trials, history, run.model)


def recommend_offers(warehouse: Warehouse, run: Run) -> DataFrame:
    """Train on past actions, then store the model and the best offer for each at-risk customer."""
    with warehouse.change() as txn:
        with scratch_table(offer_trials(txn, run), "trials") as trials:
            offer_model = offers.train(trials)
        if offer_model is not None:
            _store_model(warehouse, txn, "offers", offer_model, run.as_of)
        best_offers = offers.select_best_offers(
            offer_model, score_customers(txn, run), run.model
        )
        return txn.replace(RECOMMENDED_OFFERS, best_offers)


def load_offer_model(warehouse: Warehouse) -> LogisticRegressionModel | None:
    """Load the current offer model, or return None if none has been trained."""
    return _load_model(warehouse, "offers")


def _store_model(
    warehouse: Warehouse,
    txn: Transaction,
    name: str,
    model: LogisticRegressionModel,
    cutoff: date,
) -> None:
    model_dir = f"_models/{name}-{uuid4().hex}"
    model.save(f"{warehouse.root}/{model_dir}")
    txn.set_mark(f"model/{name}", {"folder": model_dir, "cutoff": cutoff.isoformat()})


def _load_model(warehouse: Warehouse, name: str) -> LogisticRegressionModel | None:
    metadata = warehouse.snapshot().mark(f"model/{name}")
    return metadata and LogisticRegressionModel.load(
        f"{warehouse.root}/{metadata['folder']}"
    )
