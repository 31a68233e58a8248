import math
import re
import textwrap
from collections import Counter
from itertools import combinations
from pathlib import Path

import pytest

from holdfast.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from holdfast.llm.licenses import scan_licenses
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_IDS,
    collect_by_doc_id,
    create_df,
    sorted_ids,
    text,
)

FILES_SCHEMA = "doc_id long, repository string, path string, text string"
MIT = "Released under the MIT License."
GPL = "Licensed under the GNU General Public License v 3"


def comment(wording):
    """Format license text as a source header comment with a fictitious copyright holder."""
    lines = [
        "Copyright 2020 Nobody Ltd. All rights reserved.",
        "",
        *textwrap.wrap(wording),
    ]
    return "\n".join(f"# {line}" for line in lines)


def compute_term_weights(wording):
    words = re.findall(r"\d+\.\d+|[^\W_]+", wording.lower())
    counts = Counter(
        words + [f"{first} {second}" for first, second in zip(words, words[1:])]
    )
    return {term: 1 + math.log(count) for term, count in counts.items()}


def test_similarity_matches_dense_tf_idf_cosine(spark):
    templates = {
        "A": ["use this license freely", "license a"],
        "B": ["do not use this license"],
    }
    notice = "You may use, use this License freely in 2020"
    doc_freq = Counter(
        t
        for variants in templates.values()
        for t in {
            *compute_term_weights(variants[0]),
            *compute_term_weights(variants[-1]),
        }
    )

    def vectorize(wording):
        term_freqs = compute_term_weights(wording).items()
        weights = {
            term: tf * (1 + math.log(2 / doc_freq.get(term, 2)))
            for term, tf in term_freqs
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    expected = sum(
        w * vectorize(notice).get(t, 0) for t, w in vectorize(templates["A"][0]).items()
    )
    [row] = scan_licenses(
        create_df(spark, [(1, "r", "a", notice)], FILES_SCHEMA), templates, 0.1
    ).collect()
    assert (row.license, row.similarity) == ("A", pytest.approx(expected, abs=1e-6))


def test_detects_every_license_in_wrapped_comment(spark):
    rows = [
        (doc_id, "r", name, f"{comment(max(variants, key=len))}\n{text(name)}")
        for doc_id, (name, variants) in enumerate(TEMPLATES.items())
    ]
    results = scan_licenses(create_df(spark, rows, FILES_SCHEMA)).collect()
    assert {row.path: row.license for row in results} == {
        name: name for name in TEMPLATES
    }


@pytest.mark.parametrize("written", [str, comment])
def test_detects_every_template_variant_in_header(spark, written):
    variants = [(name, wording) for name in TEMPLATES for wording in TEMPLATES[name]]
    rows = [
        (doc_id, "r", "x.py", f"{written(wording)}\n{text(name)}")
        for doc_id, (name, wording) in enumerate(variants)
    ]
    rows_by_id = collect_by_doc_id(scan_licenses(create_df(spark, rows, FILES_SCHEMA)))
    assert [row.license for _, row in sorted(rows_by_id.items())] == [
        name for name, _ in variants
    ]


def test_prefilter_keeps_all_lines_matching_custom_templates(spark):
    # Use synthetic templates with no legal keywords and test every contiguous span of their words.
    templates = {
        "A": ["do as you like with it but buy us a beer"],
        "B": ["for our eyes only"],
    }
    lines = [
        " ".join(words[start:stop])
        for words in (variants[0].split() for variants in templates.values())
        for start, stop in combinations(range(len(words) + 1), 2)
    ]
    lines += [f"{line} {text(line, 12)}" for line in lines]
    # License files are matched in full, so they give the unfiltered baseline score for each line.
    matches = {"x": {}, "LICENSE": {}}
    rows = [
        (i, f"{i}{path}", path, line)
        for i, line in enumerate(lines)
        for path in matches
    ]
    matched_df = scan_licenses(create_df(spark, rows, FILES_SCHEMA), templates).where(
        "license IS NOT NULL"
    )
    for row in matched_df.collect():
        matches[row.path][row.doc_id] = row.license, row.similarity
    assert matches["x"] == matches["LICENSE"] and len(matches["x"]) > 20


def test_single_word_license_match_is_case_sensitive(spark):
    expected_by_line = {
        "Mit.": None,
        "Komm mit.": None,
        "MIT": "MIT",
        MIT.lower(): "MIT",
    }
    expected_by_line["Komm mit.\nAll rights reserved."] = ALL_RIGHTS_RESERVED
    rows = [
        (doc_id, "r", "x.txt", line) for doc_id, line in enumerate(expected_by_line)
    ]
    rows_by_id = collect_by_doc_id(scan_licenses(create_df(spark, rows, FILES_SCHEMA)))
    assert [row.license for _, row in sorted(rows_by_id.items())] == list(
        expected_by_line.values()
    )


def test_full_license_file_match_takes_precedence_over_conflicting_line(spark):
    names = [name for name in TEMPLATES if name != ALL_RIGHTS_RESERVED]
    rows = [(0, name, "src/x.py", "code") for name in names]
    for name in names:
        conflicting_line = "Released under the ISC License." if name == "MIT" else MIT
        rows.append(
            (
                1,
                name,
                "COPYING",
                f"{comment(max(TEMPLATES[name], key=len))}\n{conflicting_line}",
            )
        )
    results = scan_licenses(create_df(spark, rows, FILES_SCHEMA)).collect()
    assert len(results) == len(rows)
    assert [row.license for row in results] == [row.repository for row in results]


def test_detects_system_license_files(spark):
    license_dir = Path("/usr/share/common-licenses")
    if not license_dir.is_dir():
        pytest.skip("this system keeps no licence texts")
    expected = {name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")}
    expected |= {
        "BSD": "BSD-3-Clause",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-3": "LGPL-3.0",
    }
    rows = [(0, name, "LICENSE", (license_dir / name).read_text()) for name in expected]
    results = scan_licenses(create_df(spark, rows, FILES_SCHEMA)).collect()
    assert {row.repository: row.license for row in results} == expected


def test_files_inherit_from_nearest_license_file_in_repository(spark, as_if_large):
    cases = [
        ("r", "LICENSE", MIT, ("MIT", "license_file", None)),
        ("r", "a/b/c/x.py", "code", ("GPL-3.0", "inherited", "a/b/COPYING.txt")),
        ("r", "a/b/COPYING.txt", GPL, ("GPL-3.0", "license_file", None)),
        ("r", "a/bc/x.py", None, ("MIT", "inherited", "LICENSE")),
        ("r", "/a//b/./y.py", "", ("GPL-3.0", "inherited", "a/b/COPYING.txt")),
        (
            "r",
            "a/b/z.py",
            f"{LONG_TEXT}\nAll rights reserved.",
            (ALL_RIGHTS_RESERVED, "header", None),
        ),
        ("r", "a/LICENSE", LONG_TEXT, ("MIT", "inherited", "LICENSE")),
        ("r", None, "code", (None, None, None)),
        (
            "other",
            "a/b/x.py",
            "They lost their driving licence in May.",
            (None, None, None),
        ),
        (
            None,
            "LICENSE-1",
            "Released under the ISC License.",
            ("ISC", "license_file", None),
        ),
        (None, "LICENSE-2", MIT, ("MIT", "license_file", None)),
        (None, "x.py", "code", ("MIT", "inherited", "LICENSE-2")),
    ]
    files_df = create_df(
        spark, [(doc_id, *case[:3]) for doc_id, case in enumerate(cases)], FILES_SCHEMA
    )
    rows_by_id = collect_by_doc_id(scan_licenses(files_df))
    actual = [
        (row.license, row.origin, row.inherited_from)
        for _, row in sorted(rows_by_id.items())
    ]
    assert actual == [case[3] for case in cases]


def test_edge_case_rows_have_no_license(spark, odd_docs):
    rows = scan_licenses(
        odd_docs.selectExpr("*", "'r' AS repository", "'a/b' AS path")
    ).collect()
    assert sorted_ids(rows) == EDGE_CASE_IDS and {row.license for row in rows} == {None}
    assert scan_licenses(create_df(spark, [], FILES_SCHEMA)).collect() == []
