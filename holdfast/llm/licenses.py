"""Detect each file's licence from its own notice, or else the nearest licence file up the tree.

Notices and licence files are matched to templates by cosine similarity of sparse TF-IDF vectors
over unigrams and bigrams. IDF is computed from the templates, so it emphasizes the terms that
distinguish licences and a file gets the same result in any corpus. Only built-in functions and
joins are used, and notices are deduplicated before matching. The joins on notices and folders are
salted to handle skew, since a single key may cover much of the corpus.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    lit,
    log,
    max_by,
    size,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
)

from holdfast.frames import from_records
from holdfast.llm.batches import sanitize_text
from holdfast.llm.groups import salted_left_join
from holdfast.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from holdfast.sources.workspace import ScratchSpace, materialize

# Patterns for the keywords that identify free-form header lines, and for licence file names.
_LEGAL_KEYWORDS_PATTERN = (
    "(?i)licen[sc]|copyright|rights reserved|permission|permitted|redistribut|warrant|"
    "free software|public domain"
)
_LICENSE_FILE_PATTERN = r"(?i)(^|/)(licen[sc]e|copying|unlicense)([._-][^/]*)?$"
# Lines at most this far apart are grouped into one header. Dated copyright lines are excluded.
_HEADER_GAP_LINES = 4
_COPYRIGHT_LINE_PATTERN = "(?i)^[^a-z]{0,9}copyright.{0,9}[0-9]{4}"
_SIMILARITY_DIGITS = 6
# Spark map lookups are linear scans, so template terms are hashed into many small maps.
_TERM_BUCKETS = 4096


def scan_licenses(
    files_df: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Detect the licence of each file, given `doc_id`, `repository`, `path` and `text` columns.

    Returns the first three plus `license`, `similarity`, `origin` and `inherited_from` (the path
    of a licence file). `origin` is 'header', 'license_file', 'inherited', or null if no licence is
    found. The entire text is searched for headers, regardless of length. For a licence file, a
    full-text match takes precedence, since individual lines may mention other licences. Otherwise
    the most similar match in a file or folder is used, with ties going to the name that sorts last.

    A file with null or empty text can only inherit a licence, and one without a path cannot
    inherit. Rows with a null repository are treated as one repository. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input returns an empty DataFrame.
    """
    with ScratchSpace() as scratch:
        weights_df = scratch.table(
            _template_weights(files_df.sparkSession, templates), "templates"
        )
        parsed_df = _with_passages(
            files_df, _classify_line_sql(weights_df, min_similarity)
        )
        parsed_df = scratch.table(parsed_df, "passages")
        passages_df = parsed_df.select("row", inline("passages"))
        passages_df = passages_df.withColumn("passage", xxhash64("text"))
        distinct_df = passages_df.select("passage", "text").distinct()
        matches_df = _find_best_matches(distinct_df, weights_df).where(
            col("own.similarity") >= min_similarity
        )
        matches_df = scratch.table(
            _drop_ambiguous_matches(matches_df, distinct_df, templates), "matches"
        )
        file_matches_df = salted_left_join(
            passages_df, matches_df, "passage", "row"
        ).where("own IS NOT NULL")
        priority = struct("own.grants", "is_whole", "own")
        best_matches_df = file_matches_df.groupBy("row").agg(
            max_by("own", priority).alias("own")
        )
        scanned_df = materialize(
            parsed_df.drop("passages").join(best_matches_df, "row", "left"),
            "own-licenses",
        )
    origin = (
        when(col("own").isNotNull() & col("is_license_file"), "license_file")
        .when(col("own").isNotNull(), "header")
        .when(col("above").isNotNull(), "inherited")
    )
    match = coalesce("own", "above.own")
    return salted_left_join(
        scanned_df,
        materialize(_resolve_inherited_licenses(scanned_df), "inherited"),
        "folder",
        "row",
    ).select(
        "doc_id",
        "repository",
        "path",
        match["license"].alias("license"),
        match["similarity"].alias("similarity"),
        origin.alias("origin"),
        when(col("own").isNull(), col("above.path")).alias("inherited_from"),
    )


def _classify_line_sql(template_weights_df: DataFrame, min_similarity: float) -> str:
    """Build SQL that flags whether a `line` `may_match` a template and whether it is `quoting`.

    `quoting` means that most of its terms are template terms. `may_match` uses an upper bound on
    cosine similarity: each term gets its maximum weight across templates, and out-of-vocabulary
    terms are counted once. The prefilter therefore has no false negatives.
    """
    buckets = [{} for _ in range(_TERM_BUCKETS)]
    bucket_sql = f"pmod(hash(term), {_TERM_BUCKETS})"
    columns = bucket_sql, "term", "idf", "array_max(postings.template_weight)"
    for bucket_id, term, idf, max_weight in template_weights_df.selectExpr(
        *columns
    ).collect():
        buckets[bucket_id][term] = {"idf": idf, "peak": max_weight}
    # Terms contain no characters that need escaping.
    vocabulary = "', '".join(term for bucket in buckets for term in bucket)
    schema = "array<map<string, struct<idf double, peak double>>>"
    lookup_sql = f"from_json('{json.dumps(buckets, ensure_ascii=False)}', '{schema}')"
    term_weights_sql = _let_sql(
        "struct((1 + ln(stop - cuts[i])) * entry.idf AS weight, entry.peak AS peak)",
        term="known[cuts[i]]",
        entry=f"{lookup_sql}[{bucket_sql}][term]",
    )
    dot_product_sql = (
        "aggregate(shared, 0D, (total, own) -> total + own.weight * own.peak)"
    )
    n_unknown_sql = "double(size(array_distinct(terms)) - size(shared))"
    squared_norm_sql = f"aggregate(shared, {n_unknown_sql}, (total, own) -> total + own.weight * own.weight)"
    threshold = min_similarity - 10**-_SIMILARITY_DIGITS
    return _let_sql(
        f"struct({dot_product_sql} > {threshold}D * sqrt({squared_norm_sql}) AS may_match,"
        " 2 * size(known) > size(terms) AS quoting)",
        words=_normalized_words_sql("line"),
        terms=_terms_sql("words"),
        known=f"sort_array(filter(terms, term -> term IN ('{vocabulary}')))",
        cuts="filter(sequence(0, size(known)), i -> NOT (get(known, i) <=> get(known, i - 1)))",
        shared=f"transform(slice(cuts, 2, size(cuts)), (stop, i) -> {term_weights_sql})",
    )


def _let_sql(body: str, **bindings: str) -> str:
    """Wrap the SQL `body` in let-style bindings, each evaluated once and visible to later ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _with_passages(files_df: DataFrame, line_classifier_sql: str) -> DataFrame:
    """Return each file with its folder and its candidate passages for matching.

    Candidates are lines that may match, headers, and the full text of a licence file. A header is
    a run of lines that quote the templates, or a run of lines containing legal keywords.
    """
    # Merges no partitions, but stops Spark from evaluating a local table before constant folding.
    coalesced_df = files_df.coalesce((1 << 31) - 1)
    lines_df = coalesced_df.select(
        "doc_id",
        "repository",
        "path",
        sanitize_text(),
        coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False)).alias(
            "is_license_file"
        ),
    ).withColumn("lines", split("text", "\n"))
    classified_df = lines_df.withColumn(
        "kinds", expr(f"transform(lines, line -> {line_classifier_sql})")
    )
    classified_df = classified_df.withColumns(
        {
            "candidates": _places("kinds[at].may_match"),
            "quoting": _places("kinds[at].quoting"),
            "legal": _places(f"lines[at] RLIKE '{_LEGAL_KEYWORDS_PATTERN}'"),
        }
    )
    headers_sql = f"{_headers_sql('quoting')}, {_headers_sql('legal')}"
    excerpts_sql = f"concat(transform(candidates, at -> lines[at]), {headers_sql})"
    full_text_sql = (
        "if(is_license_file, array(struct(text, true AS is_whole)), array())"
    )
    path_segments_sql = "filter(split(regexp_extract(path, '(?s)^(.*)/'), '/'), step -> step NOT IN ('', '.'))"
    return classified_df.selectExpr(
        "monotonically_increasing_id() AS row",
        "doc_id",
        "repository",
        "path",
        "is_license_file",
        f"concat(array(string(repository)), {path_segments_sql}) AS folder",
        f"concat(transform(array_distinct({excerpts_sql}),"
        f" part -> struct(part AS text, false AS is_whole)), {full_text_sql}) AS passages",
    )


def _places(condition: str) -> Column:
    """Return the indices of the lines satisfying `condition`, which refers to the index as `at`."""
    return expr(f"filter(sequence(0, size(lines) - 1), at -> {condition})")


def _headers_sql(indices_col: str) -> str:
    """Build SQL that groups nearby line indices into headers and returns each header's text."""
    starts_sql, ends_sql = (
        f"filter({indices_col}, (at, i) ->"
        f" nvl(abs(get({indices_col}, i {offset}) - at) > {_HEADER_GAP_LINES}, true))"
        for offset in ("- 1", "+ 1")
    )
    header_sql = f"filter(slice(lines, a + 1, z - a + 1), line -> line NOT RLIKE '{_COPYRIGHT_LINE_PATTERN}')"
    return f"zip_with({starts_sql}, {ends_sql}, (a, z) -> concat_ws(' ', {header_sql}))"


def _normalized_words_sql(text: str) -> str:
    return _extract_words_sql(_normalize_text_sql(text))


def _normalize_text_sql(text: str) -> str:
    return f"replace(lower({text}), 'licence', 'license')"


def _extract_words_sql(text: str) -> str:
    return rf"regexp_extract_all({text}, r'\d+\.\d+|[\p{{L}}\d]+', 0)"


def _terms_sql(words: str) -> str:
    bigram_sql = f"(word, i) -> concat({words}[i], ' ', word)"
    return f"concat({words}, transform(slice({words}, 2, size({words})), {bigram_sql}))"


def _term_frequencies(texts_df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per text and term, with the sublinear term frequency `tf`."""
    tokenized_df = texts_df.withColumn("words", expr(_normalized_words_sql("text")))
    terms_df = tokenized_df.selectExpr(*keys, f"explode({_terms_sql('words')}) AS term")
    return terms_df.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _l2_normalize(weight: Column, partition_col: str) -> Column:
    return weight / sqrt(F.sum(weight * weight).over(Window.partitionBy(partition_col)))


def _template_weights(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an inverted index of template terms, with each term's `idf` and weight per template."""
    records = [
        {"license": name, "text": text}
        for name in templates
        for text in templates[name]
    ]
    records = [
        {"template": template_id, **record}
        for template_id, record in enumerate(records)
    ]
    templates_df = from_records(
        spark, records, "template int, license string, text string"
    ).coalesce(1)
    n_licenses = size(collect_set("license").over(Window.partitionBy("term")))
    return (
        _term_frequencies(templates_df, "template", "license")
        .withColumn("idf", 1 + log(len(templates) / n_licenses))
        .withColumn(
            "template_weight", _l2_normalize(col("tf") * col("idf"), "template")
        )
        .groupBy("term", "idf")
        .agg(
            collect_list(struct("template", "license", "template_weight")).alias(
                "postings"
            )
        )
    )


def _find_best_matches(
    passages_df: DataFrame, template_weights_df: DataFrame
) -> DataFrame:
    """Return each passage's most similar template as a struct `own` that sorts better matches last.

    The broadcast is only as large as the templates, which the caller already holds in memory.
    Out-of-vocabulary terms, such as names or years, get the same IDF as the most common terms.
    If the passage and template share exactly one term, `lone_term` is its hash.
    """
    terms_df = _term_frequencies(passages_df, "passage")
    weight = _l2_normalize(col("tf") * coalesce("idf", lit(1.0)), "passage")
    similarities_df = (
        terms_df.join(broadcast(template_weights_df), "term", "left")
        .withColumn("weight", weight)
        .select("passage", "weight", xxhash64("term").alias("term"), inline("postings"))
        .groupBy("passage", "template", "license")
        .agg(
            expr(
                f"round(sum(weight * template_weight), {_SIMILARITY_DIGITS}) AS similarity"
            ),
            expr("IF(count(*) = 1, max(term), NULL) AS lone_term"),
        )
    )
    best_matches_df = similarities_df.groupBy("passage").agg(
        expr("max((similarity, license, lone_term)) AS best")
    )
    grants_rights = (col("best.license") != ALL_RIGHTS_RESERVED).alias("grants")
    match = struct(grants_rights, "best.similarity", "best.license")
    return best_matches_df.select("passage", match.alias("own"), "best.lone_term")


def _drop_ambiguous_matches(
    matches_df: DataFrame,
    passages_df: DataFrame,
    templates: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Drop single-term matches unless they are exact or the word's case matches a template.

    A single rare word can pass the threshold, and only case distinguishes "MIT" from German "mit".
    """
    words = re.findall(r"\d+\.\d+|[^\W_]+", " ".join(map(" ".join, templates.values())))
    cased_vocabulary = "', '".join(sorted(set(words)))
    is_shared_sql = f"word -> word IN ('{cased_vocabulary}') AND xxhash64({_normalize_text_sql('word')}) = lone_term"
    case_match_sql = f"exists({_extract_words_sql('text')}, {is_shared_sql})"
    return (
        matches_df.join(passages_df, "passage")
        .where(f"lone_term IS NULL OR own.similarity = 1 OR {case_match_sql}")
        .select("passage", "own")
    )


def _resolve_inherited_licenses(scanned_df: DataFrame) -> DataFrame:
    """Return as `above` the best licence file in each folder or its nearest ancestor with one."""
    folder_licenses_df = (
        scanned_df.where("is_license_file AND own IS NOT NULL")
        .groupBy(col("folder").alias("ancestor"))
        .agg(F.max(struct("own", "path")).alias("above"))
    )
    ancestors_sql = (
        "explode(transform(folder, (step, i) -> slice(folder, 1, i + 1))) AS ancestor"
    )
    ancestors_df = (
        scanned_df.select("folder").distinct().selectExpr("folder", ancestors_sql)
    )
    return (
        salted_left_join(ancestors_df, folder_licenses_df, "ancestor", "folder")
        .where("above IS NOT NULL")
        .groupBy("folder")
        .agg(max_by("above", size("ancestor")).alias("above"))
    )
