"""Test approximate and randomized results against exact values, within tolerance."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from dataclasses import replace

import pytest

from holdfast import Extract
from holdfast.operators.estimates import active_customers
from holdfast.operators.experiments import assign_arms
from holdfast.operators.scoring import score_customers_as_of
from holdfast.operators.signals import SIGNALS
from holdfast.plans.experiments import experiment_results, start_experiment
from holdfast.queries import sql
from holdfast.queries.catalog import QUERIES
from holdfast.tables import FACT_TABLES, SESSIONS
from tests.builders import RUN, days_ago, collect_sorted_rows
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["odd_dir", "large_data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def is_within_rank_tolerance(values, estimate, quantile, tolerance):
    """Return whether `estimate` is in `values` with a rank within `tolerance` of `quantile`."""
    values = sorted(values)
    min_rank = bisect_left(values, estimate) + 1
    max_rank = bisect_right(values, estimate)
    margin = tolerance * len(values) + 1
    return (
        min_rank <= max_rank
        and min_rank - margin <= quantile * len(values) <= max_rank + margin
    )


def test_approx_active_customers_are_within_five_percent(spark, folder):
    _, exact = run_sql(
        f"""SELECT day, span, count(customer_id), count(DISTINCT customer_id)
            FROM (SELECT day, unnest([1, 7, 30]) AS span FROM ({sql.statement("history_days")}))
            LEFT JOIN fact_customer_activity ON activity_date > day - span AND activity_date <= day
            GROUP BY ALL ORDER BY ALL""",
        folder,
    )
    estimated = collect_sorted_rows(QUERIES["approx_active_customers"](spark, folder))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, session_count, estimate), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimate - exact_count) <= (
            max(0.05 * exact_count, 2) if session_count else 0
        )


def test_active_customer_estimate_ignores_duplicates_and_row_order(
    spark, large_data_dir
):
    sessions_df = Extract(spark, large_data_dir).read(SESSIONS)
    baseline, shuffled = (
        collect_sorted_rows(active_customers(df, RUN.history).drop("sessions"))
        for df in (sessions_df, sessions_df.union(sessions_df).repartition(7))
    )
    assert baseline == shuffled


def test_signal_percentiles_are_within_rank_tolerance(spark, folder):
    columns, customers = run_sql(sql.statement("scored_customers"), folder)
    customers_by_risk = {}
    for customer in customers:
        customers_by_risk.setdefault(customer[columns.index("risk_level")], []).append(
            customer
        )

    estimates = collect_sorted_rows(QUERIES["approx_signal_percentiles"](spark, folder))
    assert (
        len({row[:3] for row in estimates})
        == len(estimates)
        == len(customers_by_risk) * len(SIGNALS) * 6
    )
    assert estimates == sorted(estimates, key=lambda row: (*row[:2], row[4]))
    for risk_level, signal, percentile, size, estimate in estimates:
        values = [
            customer[columns.index(signal)]
            for customer in customers_by_risk[risk_level]
        ]
        assert size == len(values) and is_within_rank_tolerance(
            values, estimate, percentile / 100, 0.005
        )


def test_resolution_time_percentiles_are_within_rank_tolerance(spark, folder):
    _, exact = run_sql(
        """SELECT date_trunc('month', ticket_date)::DATE, priority_level, count(*),
                  ifnull(list(resolution_hours)
                         FILTER (resolution_status = 'RESOLVED' AND resolution_hours >= 0), [])
           FROM fact_support_interactions WHERE ticket_date IS NOT NULL
           GROUP BY ALL ORDER BY ALL""",
        folder,
    )
    estimated = collect_sorted_rows(QUERIES["approx_resolution_times"](spark, folder))
    assert [row[:4] for row in estimated] == [(*row[:3], len(row[3])) for row in exact]
    for (*_, median, p95), (*_, hours) in zip(estimated, exact):
        if hours:
            assert is_within_rank_tolerance(
                hours, median, 0.5, 0.01
            ) and is_within_rank_tolerance(hours, p95, 0.95, 0.01)
            assert median <= p95
        else:
            assert median is None and p95 is None


def test_heavy_customers_match_exact_heavy_hitters(spark, folder):
    table_queries = (
        f"""(SELECT '{table.name}', customer_id, count(*) AS own, sum(count(*)) OVER () AS total
             FROM {table.name} WHERE customer_id IS NOT NULL
             GROUP BY customer_id QUALIFY 500 * own >= total)"""
        for table in FACT_TABLES
    )
    _, exact = run_sql(" UNION ALL ".join(table_queries), folder)
    assert_same_rows(
        collect_sorted_rows(QUERIES["approx_heavy_customers"](spark, folder)), exact
    )


def test_every_at_risk_customer_gets_an_arm_and_strata_are_balanced(spark, folder):
    assignments = collect_sorted_rows(QUERIES["assign_test_arms"](spark, folder))
    scored_sql = sql.statement("scored_customers")
    _, at_risk = run_sql(
        f"SELECT customer_id, risk_level, country FROM ({scored_sql}) WHERE score >= 50",
        folder,
    )
    assert_same_rows([row[:3] for row in assignments], at_risk)
    arm_sizes = Counter(row[1:] for row in assignments)
    for risk_level, country, _ in arm_sizes:
        assert (
            abs(
                arm_sizes[risk_level, country, "offer"]
                - arm_sizes[risk_level, country, "control"]
            )
            <= 1
        )


def create_single_stratum_df(spark, size):
    return spark.range(size).selectExpr(
        "format_string('%06d', id) AS customer_id",
        "'HIGH RISK' AS risk_level",
        "'X' AS country",
    )


def test_large_stratum_assignment_is_balanced_random_and_reproducible(spark):
    size = 40_001
    assignments = collect_sorted_rows(
        assign_arms(create_single_stratum_df(spark, size)), "customer_id", "arm"
    )
    in_offer_arm = [arm == "offer" for _, arm in assignments]
    assert abs(2 * sum(in_offer_arm) - size) == 1

    tolerance = 4 * math.sqrt(size) / 2
    assert abs(sum(in_offer_arm[: size // 2]) - size / 4) < tolerance
    assert (
        abs(
            sum(left == right for left, right in zip(in_offer_arm, in_offer_arm[1:]))
            - size / 2
        )
        < tolerance
    )
    repartitioned_df = assign_arms(create_single_stratum_df(spark, size).repartition(7))
    assert collect_sorted_rows(repartitioned_df, "customer_id", "arm") == assignments


def test_assignments_are_persisted_and_differ_between_experiments(spark, warehouse):
    def collect_assignments(name, size):
        assignments_df = start_experiment(
            warehouse, name, create_single_stratum_df(spark, size), RUN
        )
        return collect_sorted_rows(assignments_df, "customer_id", "arm")

    assert (
        collect_assignments("spring", 50)
        == collect_assignments("spring", 80)
        != collect_assignments("autumn", 50)
    )


def test_experiment_results_count_returning_customers_per_arm(odd_warehouse, odd_rows):
    past_run = replace(RUN, as_of=days_ago(31))
    features_df = score_customers_as_of(odd_warehouse.snapshot(), past_run)
    assignments = start_experiment(
        odd_warehouse, "spring", features_df, past_run
    ).collect()
    start_experiment(odd_warehouse, "another", features_df, RUN)
    returned_ids = {
        session["customer_id"]
        for session in odd_rows[SESSIONS]
        if session["activity_date"]
        and days_ago(30) <= session["activity_date"] <= days_ago(1)
    }
    results = experiment_results(odd_warehouse.snapshot(), "spring").collect()
    assert {row.risk_level for row in results} == {
        row.risk_level for row in assignments
    }
    for risk_level, *counts, _, _ in results:
        offer_ids, control_ids = (
            {
                row.customer_id
                for row in assignments
                if (row.risk_level, row.arm) == (risk_level, arm)
            }
            for arm in ("offer", "control")
        )
        assert counts == [
            *map(
                len,
                (
                    offer_ids,
                    offer_ids & returned_ids,
                    control_ids,
                    control_ids & returned_ids,
                ),
            )
        ]


def test_placebo_shows_no_significant_lift(spark, large_data_dir):
    results = QUERIES["placebo_experiment"](spark, large_data_dir).collect()
    assert len(results) == 2 and all(abs(row.z_score) < 3 for row in results)
