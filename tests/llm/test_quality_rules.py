import random
from collections import Counter

import pytest

from holdfast.llm import quality_rules, queries, statements
from holdfast.llm.quality_rules import (
    MINIMAL,
    RULES,
    STANDARD,
    STRICT,
    apply_policy,
    evaluate_rules,
)
from tests.llm.corpora import (
    EDGE_CASE_IDS,
    collect_by_doc_id,
    create_documents_df,
    generate_words,
    sorted_ids,
    run_reference_sql,
    text,
)

# Synthetic texts, each deliberately corrupted to violate the rule named by its key.
FAILING_TEXT_BY_RULE = {
    "too_few_words": text(1, 49),
    "repeated_phrases": f"{text(2, 40)} {text(2, 40)}",
    "symbols": " ".join(
        f"{word}#" if i % 5 == 0 else word for i, word in enumerate(generate_words(3))
    ),
    "odd_word_length": " ".join(word * 5 for word in generate_words(4)),
    "shouting": text(5).upper(),
    "few_letters": " ".join(f"{word}12345" for word in generate_words(6)),
    "repeated_lines": "\n".join(
        [*random.Random(7).choices(generate_words(7, 9), k=30), text(7, 200)]
    ),
    "bullet_list": "\n".join(f"- {text(seed, 9)}" for seed in range(9)),
    "cut_off_lines": "\n".join(f"{text(seed, 9)}..." for seed in range(9)),
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    docs_df = create_documents_df(
        spark, [text(0, 50), *FAILING_TEXT_BY_RULE.values(), "SHORT AND LOUD"]
    )
    return quality_rules.materialize_rule_results(
        docs_df, str(tmp_path_factory.mktemp("rules") / "ledger")
    )


def test_query_matches_reference_sql(spark, data_dir):
    rows = queries.rule_verdicts(spark, data_dir).collect()
    assert sorted(row[:7] for row in rows) == run_reference_sql(
        statements.TEXT_MEASUREMENTS_SQL, data_dir
    )
    assert not any(row.base_failed and row.kept for row in rows)
    quality_labels = dict(
        queries.read_table(spark, data_dir, "labels").drop("toxic").collect()
    )
    confusion_matrix = Counter(
        (quality_labels.get(row.doc_id), row.kept)
        for row in rows
        if not row.base_failed
    )
    assert (
        confusion_matrix[1, False] + confusion_matrix[0, True]
        <= 0.01 * confusion_matrix[1, True]
    )


def test_repeated_word_count_matches_brute_force(spark):
    rng = random.Random(3)
    word_lists = [
        rng.choices(["a", "A", "b", "ab", "😀"], k=rng.randint(0, 40))
        for _ in range(300)
    ]
    rows_by_id = collect_by_doc_id(
        evaluate_rules(
            create_documents_df(
                spark, [rng.choice(" \n\t").join(w) for w in word_lists]
            )
        )
    )
    for doc_id, words in enumerate(word_lists):
        trigrams = list(zip(words, words[1:], words[2:]))
        repeat_starts = [
            start
            for start, trigram in enumerate(trigrams)
            if trigrams.count(trigram) > 1
        ]
        covered_positions = {
            start + offset for start in repeat_starts for offset in range(3)
        }
        assert rows_by_id[doc_id].n_repeat_words == len(covered_positions)


def test_rules_reject_violations_and_accept_text_at_threshold(ledger):
    rows_by_id = collect_by_doc_id(apply_policy(ledger, STRICT))
    assert (
        rows_by_id[0].kept
        and rows_by_id[0].failures == 0
        and rows_by_id[0].policy_version == 3
    )
    assert [
        rows_by_id[doc_id].rejected_by[0]
        for doc_id in range(1, len(FAILING_TEXT_BY_RULE) + 1)
    ] == [*FAILING_TEXT_BY_RULE]


def test_rule_ablation_matches_toggling_each_rule(ledger):
    rows = ledger.collect()

    def get_passing_rows(rules):
        return {
            row
            for row in rows
            if not row.failures & quality_rules.QualityPolicy(0, rules).mask
        }

    report = {row.rule: row for row in quality_rules.rule_ablation(ledger).collect()}
    for bit, rule in enumerate(RULES):
        affected_rows = get_passing_rows(STANDARD.rules) ^ get_passing_rows(
            tuple({rule} ^ set(STANDARD.rules))
        )
        assert report[rule].in_policy == (rule in STANDARD.rules)
        assert report[rule].n_failed == sum(row.failures >> bit & 1 for row in rows)
        assert report[rule].n_decisive == len(affected_rows)
        assert report[rule].decisive_words == sum(row.n_words for row in affected_rows)
    assert report["repeated_lines"].implied == 1 << report["some_repeated_lines"].bit


def test_compare_policies_counts_outcome_transitions(ledger):
    transitions = quality_rules.compare_policies(ledger, MINIMAL, STANDARD).collect()
    assert {row[:3] for row in transitions} == {
        (False, False, 3),
        (True, False, 5),
        (True, True, 3),
    }


def test_filter_plan_tokenizes_once_without_python_udf_or_shuffle(spark, data_dir):
    filtered_df = apply_policy(
        evaluate_rules(queries.read_table(spark, data_dir))
    ).where("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count(r"[^\x20\x09-\x0D]+, 0)") == 1


def test_computes_per_row_metrics_for_edge_cases(odd_docs, no_docs):
    rows = apply_policy(evaluate_rules(odd_docs)).collect()
    assert sorted_ids(rows) == EDGE_CASE_IDS
    assert {(row.n_words, row.failures) for row in rows if row.doc_id in (1, 2, 3)} == {
        (0, 1)
    }
    assert [(row.n_words, row.kept) for row in rows if row.doc_id == 4] == [
        (150_000, True)
    ]
    assert [(row.n_words, row.word_chars) for row in rows if row.doc_id == 7] == [
        (4, 6)
    ]
    assert quality_rules.rule_ablation(evaluate_rules(no_docs)).collect() == []
