"""Text quality rules evaluated to a failure bitmask, using only built-in Spark functions.

Texts are scanned once to compute metrics and evaluate every rule. A policy is a mask over the
stored bits, so changing the policy or running a rule ablation never rescans the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, getbit, lit, posexplode

# Failure condition for each rule. A rule's bit index is its position here, so append new rules.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "few_letters": "100 * n_non_letters > 30 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "too_many_words": "n_words > 100000",
}

_WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_PHRASE_WORDS = 3

_MEASUREMENTS = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_symbols": "regexp_count(non_letters, '[#*$%&|<>]')",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": (
        "aggregate(transform(repeats,"
        f" (at, i) -> least({_PHRASE_WORDS}, get(repeats, i + 1) - at)),"
        " 0L, (total, words) -> total + words)"
    ),
    "n_lines": "size(lines)",
    "n_capitals": r"regexp_count(text, r'\p{Lu}')",
    "n_non_letters": "length(non_letters)",
    "n_bullet_lines": r"size(filter(lines, line -> left(ltrim(line), 2) IN ('- ', '* ', '• ')))",
    "n_ellipsis_lines": "size(filter(lines, line -> line LIKE ANY ('%...', '%…')))",
}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in set(self.rules))

    def keeps(self) -> Column:
        return col("failures").bitwiseAND(self.mask) == 0


MINIMAL = QualityPolicy(1, ("too_few_words", "repeated_phrases"))
STANDARD = QualityPolicy(
    2,
    (
        *MINIMAL.rules,
        "symbols",
        "odd_word_length",
        "shouting",
        "few_letters",
        "repeated_lines",
    ),
)
STRICT = QualityPolicy(
    3,
    (
        *STANDARD.rules,
        "some_repeated_lines",
        "bullet_list",
        "cut_off_lines",
        "too_many_words",
    ),
)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, its metrics, and a `failures` bitmask of the rules it fails.

    A null or empty text has 0 for every metric and fails only `too_few_words`. Texts are processed
    in full, in O(n log n) time. Rows are evaluated independently, so duplicates and null ids are
    preserved, and empty input produces empty output. A value exactly at a threshold passes. Other
    columns are ignored.
    """
    tokenized = docs.selectExpr(
        "doc_id", "coalesce(string(text), '') AS text"
    ).selectExpr(
        "*",
        f"regexp_extract_all(text, {_WORD_PATTERN}, 0) AS words",
        rf"filter(split(text, '\n'), line -> line RLIKE {_WORD_PATTERN}) AS lines",
        r"regexp_replace(text, r'[\p{L}\x20\x09-\x0D\p{M}]+', '') AS non_letters",
    )
    metrics_expr = ", ".join(
        f"bigint({expr}) AS {name}" for name, expr in _MEASUREMENTS.items()
    )
    bitmask_expr = " | ".join(
        f"if({condition}, {1 << bit}L, 0L)"
        for bit, condition in enumerate(RULES.values())
    )
    # `inline` blocks predicate pushdown, which would otherwise re-split the text for every word.
    metrics = _with_repeated_phrases(tokenized).selectExpr(
        "doc_id", f"inline(array(struct({metrics_expr})))"
    )
    return metrics.withColumn("failures", F.expr(bitmask_expr))


def materialize_rule_results(docs: DataFrame, path: str) -> DataFrame:
    """Write the rule results to a new directory and read them back, for reuse across policies."""
    results = evaluate_rules(docs)
    results.write.parquet(path)
    return docs.sparkSession.read.schema(results.schema).parquet(path)


def apply_policy(results: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Add `kept`, `policy_version` and `rejected_by` (the policy rules that the row fails)."""
    failed_bits = col("failures").bitwiseAND(policy.mask)
    reasons = F.filter(lit(list(RULES)), lambda _, bit: getbit(failed_bits, bit) == 1)
    return results.withColumns(
        {
            "kept": policy.keeps(),
            "policy_version": lit(policy.version),
            "rejected_by": reasons,
        }
    )


def rule_ablation(results: DataFrame, policy: QualityPolicy = STANDARD) -> DataFrame:
    """Report the impact of each rule under a policy. Empty input produces empty output.

    `n_failed` counts the documents that fail the rule. `n_decisive` counts those that fail no
    other policy rule, and `decisive_words` totals their words: removing the rule would keep them,
    and adding it would reject them. `implied` is the bitmask of the other rules that fail whenever
    this one does.
    """
    failure_counts = results.groupBy("failures").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    per_rule = failure_counts.select(
        "*", posexplode(lit(list(RULES))).alias("bit", "rule")
    ).selectExpr(
        "*",
        "getbit(failures, bit) = 1 AS failed",
        "failures & ~shiftleft(1L, bit) AS others",
    )
    is_decisive = f"failed AND (others & {policy.mask}L) = 0"
    return per_rule.groupBy("bit", "rule").agg(
        F.expr(f"getbit({policy.mask}L, bit) = 1 AS in_policy"),
        F.expr("sum(if(failed, docs, 0)) AS n_failed"),
        F.expr(f"sum(if({is_decisive}, docs, 0)) AS n_decisive"),
        F.expr(f"sum(if({is_decisive}, words, 0)) AS decisive_words"),
        F.expr("coalesce(bit_and(others) FILTER (WHERE failed), 0) AS implied"),
    )


def compare_policies(
    results: DataFrame, old: QualityPolicy, new: QualityPolicy
) -> DataFrame:
    """Count documents and words for each combination of outcomes under two policies."""
    return results.groupBy(
        old.keeps().alias("kept_before"), new.keeps().alias("kept_after")
    ).agg(count("*").alias("n_docs"), F.sum("n_words").alias("n_words"))


def _with_repeated_phrases(df: DataFrame) -> DataFrame:
    """Add `repeats`, the sorted positions of phrases that occur more than once in `words`.

    Sorting longs that pack each phrase's hash and position cheaply finds the few candidate
    duplicates. Only those are then sorted and compared as strings.
    """
    phrase_expr = ", ".join(f"words[i + {offset}]" for offset in range(_PHRASE_WORDS))
    column_exprs = {
        "keys": (
            f"sort_array(transform(slice(words, {_PHRASE_WORDS}, size(words)),"
            f" (word, i) -> shiftleft(xxhash64({phrase_expr}), {_POSITION_BITS}) | i))"
        ),
        "suspects": (
            f"filter(keys, (key, i) -> shiftright(key ^ get(keys, i - 1), {_POSITION_BITS}) = 0"
            f" OR shiftright(key ^ get(keys, i + 1), {_POSITION_BITS}) = 0)"
        ),
        "phrases": (
            f"sort_array(transform(transform(suspects, key -> int(key & {_POSITION_MASK})), at ->"
            f" named_struct('text', concat_ws(' ', slice(words, at + 1, {_PHRASE_WORDS})),"
            " 'at', at)))"
        ),
        "repeats": (
            "sort_array(filter(phrases, (phrase, i) -> phrase.text = get(phrases, i - 1).text"
            " OR phrase.text = get(phrases, i + 1).text).at)"
        ),
    }
    for name, expr in column_exprs.items():
        df = df.withColumn(name, F.expr(expr))
    return df
