"""Tests for benchmark decontamination and licence scanning."""

import random
import re
from itertools import product

import pyarrow as pa
import pytest

from riskloom.llm.decontamination import Phrases, find_contamination
from riskloom.llm.license_templates import TEMPLATES, LicenseTemplate
from riskloom.llm.licenses import make_notice_reader, patience_align, scan_licenses
from riskloom.llm.texts import ALPHANUMERIC_TABLE, WordIndex
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    reference_contamination,
    replace_random_words,
    random_text,
    extract_spans,
    table,
)
from tests.support import plan_of

QUESTION = random_text(1, 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, "Zwei, Wörter hier?"),
    (None, random_text(2, 14)),
    (3, None),
    (4, "?!"),
]

_TERMS_BY_LICENSE = {template.license: template.terms for template in TEMPLATES}
LICENSE_VARIANTS = [
    *TEMPLATES,
    *(
        LicenseTemplate(name, terms, f"SPDX-License-Identifier: {name}")
        for name, terms in _TERMS_BY_LICENSE.items()
    ),
]


def benchmark(spark, items):
    return table(spark, items, "item_id BIGINT, text STRING")


@pytest.mark.parametrize("block_bytes", [2**20, 200])
def test_contamination_matches_brute_force(spark, block_bytes):
    words = QUESTION.split()
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(20 + n, 60 * n)} {'; '.join(words[n : 2 * n + 9]).replace('k', 'K')}"
            for n in range(9)
        ),
        " ".join(words[:7]),
        " ".join(words[7:14]),
        f"{QUESTION} {QUESTION} - {random_text(2, 14)} zwei wörter hier",
        replace_random_words(QUESTION, 0, 1),
        f"{random_text(3, 1000) * 400} {QUESTION}",
    ]
    actual = collect_by_id(
        find_contamination(
            table(spark, enumerate(texts)),
            benchmark(spark, BENCHMARK_ITEMS),
            block_bytes=block_bytes,
        )
    )
    for doc_id, text in enumerate(texts):
        n_words, n_hit, item_ids = reference_contamination(text, BENCHMARK_ITEMS, 13)
        assert (
            actual[doc_id]["n_words"],
            actual[doc_id]["n_hit"],
            actual[doc_id]["item_ids"],
        ) == (n_words, n_hit, item_ids)
        assert actual[doc_id]["contaminated"] == (n_hit > 0 and 20 * n_hit >= n_words)
        assert (
            reference_contamination(actual[doc_id]["clean_text"], [], 13)[0]
            == n_words - n_hit
        )
        assert n_hit or actual[doc_id]["clean_text"] == text


@pytest.mark.parametrize("window", [1, 2, 3, 6, 13])
def test_seed_lookup_finds_every_ngram_at_any_offset_and_item_length(window):
    items = [
        [f"w{length}x{position}" for position in range(length)]
        for length in range(3 * window)
    ]
    texts = [
        " ".join(words[start : start + window])
        for words in items[1:]
        for start in range(max(len(words) - window + 1, 1))
    ]
    phrases = Phrases(
        pa.table({"item_id": [""] * len(items), "text": list(map(" ".join, items))}),
        window,
    )
    words = WordIndex(pa.array(texts), ALPHANUMERIC_TABLE, fold_case=True)
    starts, stops, _ = phrases.occurrences(words)
    assert sorted(zip(starts, stops)) == list(zip(words.offsets, words.offsets[1:]))


def test_flags_five_percent_overlap_and_merges_spans(spark):
    rows = [
        (1, "Red fox, " + "x " * 38),
        (1, "Red fox, " + "x " * 38),
        (None, "y red fox red fox! " + "x " * 76),
    ]
    docs = table(spark, rows).selectExpr("*", "1 AS hits", "2 AS N_WORDS", "3 AS kept")
    actual = (
        find_contamination(docs, benchmark(spark, [(1, "red fox")]))
        .orderBy("doc_id")
        .toArrow()
        .to_pylist()
    )
    assert [(row["contaminated"], row["kept"]) for row in actual] == [
        (False, 3),
        (True, 3),
        (True, 3),
    ]
    assert extract_spans(rows[2][1], actual[0]["hits"]) == ["red fox red fox! "]


def test_empty_inputs(spark):
    assert (
        find_contamination(table(spark, []), benchmark(spark, BENCHMARK_ITEMS)).count()
        == 0
    )
    row = find_contamination(
        table(spark, [(1, QUESTION)]), benchmark(spark, [])
    ).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.clean_text) == (
        30,
        0,
        [],
        QUESTION,
    )
    assert scan_licenses(table(spark, [])).count() == 0


def test_filtered_scans_avoid_shuffle_and_evaluate_udf_once(spark):
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    clean_df = find_contamination(docs, benchmark(spark, BENCHMARK_ITEMS)).where(
        "NOT contaminated"
    )
    for plan in map(
        plan_of, (clean_df, scan_licenses(docs).where("size(licenses) = 0"))
    ):
        assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1


def test_distinguishes_each_template_from_similar_licenses(spark):
    texts = [
        f"{random_text(n, 50)}\n{template.text}\n{random_text(n + 1, 50)}"
        for n, template in enumerate(LICENSE_VARIANTS)
    ]
    actual = collect_by_id(scan_licenses(table(spark, enumerate(texts))))
    for doc_id, template in enumerate(LICENSE_VARIANTS):
        assert [
            (notice["license"], notice["coverage"])
            for notice in actual[doc_id]["notices"]
        ] == [(template.license, 1.0)]
        assert actual[doc_id]["strictest_terms"] == template.terms


def test_detects_edited_repeated_and_large_offset_notices(spark):
    mit_text = " ".join(
        next(
            template.text for template in TEMPLATES if "sublicense" in template.text
        ).split()
    )
    texts = [
        replace_random_words(mit_text, 1, 9).replace(", ", ",\n * ").upper(),
        "All rights reserved. " * 3,
        f"{random_text(1, 1000) * 400} Licensed under the MIT license; é LICENSED UNDER cc by-nc 4.0",
        replace_random_words(mit_text, 2, 30),
        " ".join(reversed(mit_text.split())),
        "Licensed under the GNU General Public License, version 7. Released under the other License.",
        "all rights",
        "reserved",
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_by_id(scan_licenses(table(spark, enumerate(texts))))
    assert (
        actual[0]["licenses"] == ["MIT"]
        and 0.85 < actual[0]["notices"][0]["coverage"] < 0.95
    )
    assert extract_spans(texts[1], actual[1]["notices"]) == ["All rights reserved"] * 3
    assert extract_spans(texts[2], actual[2]["notices"]) == [
        "under the MIT license",
        "LICENSED UNDER cc by-nc 4.0",
    ]
    assert (actual[2]["licenses"], actual[2]["strictest_terms"]) == (
        ["CC-BY-NC-4.0", "MIT"],
        "non_commercial",
    )
    assert all(
        (actual[doc_id]["licenses"], actual[doc_id]["strictest_terms"]) == ([], None)
        for doc_id in range(3, len(texts))
    )


def test_handles_spdx_tags_older_versions_and_trailing_numbers(spark):
    expected = {
        "// SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
        "# SPDX-License-Identifier: MIT\n# SPDX-License-Identifier: CC-BY-NC-SA-4.0": [
            "CC-BY-NC-SA-4.0",
            "MIT",
        ],
        "SPDX-License-Identifier: Other-1.0": [],
        "SPDX-License-Identifier: ISC\nCC0 1.0 Universal": ["CC0-1.0", "ISC"],
        "Licensed under CC BY-NC 2.0, see page 4": ["CC-BY-NC-2.0"],
        "Licensed under CC BY-SA 2.5": ["CC-BY-SA-2.5"],
        "licensed under a Creative Commons Attribution-NoDerivs 3.0 Unported License": [
            "CC-BY-ND-3.0"
        ],
        "Licensed under the GNU Lesser General Public License, version 2.": [
            "LGPL-2.0"
        ],
        "Licensed under the GNU General Public License, version 3. 2 files follow.": [
            "GPL-3.0"
        ],
        "Licensed under the GNU General Public License, version 2. 3 files follow.": [
            "GPL-2.0"
        ],
    }
    assert (
        dict(
            scan_licenses(table(spark, enumerate(expected)))
            .select("text", "licenses")
            .collect()
        )
        == expected
    )


def test_handles_spdx_expressions_copyright_lines_titles_and_short_names(spark):
    spdx_tag = "SPDX-License-Identifier:"
    copyright_notice = "Copyright (c) 1999 A. Person.\nAll rights reserved."
    bsd_text = next(
        template.text for template in TEMPLATES if "endorse" in template.text
    )
    mpl_text = "The contents of this file are subject to the Mozilla Public License Version 1.1"
    # Synthetic notices based on the published licence texts.
    expected = {
        f"{spdx_tag} MIT AND GPL-3.0-only": (["GPL-3.0", "MIT"], "copyleft"),
        f"{spdx_tag} Apache-2.0 AND CC-BY-NC-4.0": (
            ["Apache-2.0", "CC-BY-NC-4.0"],
            "non_commercial",
        ),
        f"/* {spdx_tag} GPL-2.0+ or MIT */": (["GPL-2.0", "MIT"], "permissive"),
        f"{spdx_tag} GPL-2.0-or-later WITH Classpath-exception-2.0": (
            ["GPL-2.0"],
            "copyleft",
        ),
        f"{spdx_tag} ISC OR MIT AND MPL-2.0": (["ISC", "MIT", "MPL-2.0"], "permissive"),
        f"{spdx_tag} (ISC OR MIT) AND MPL-2.0": (["ISC", "MIT", "MPL-2.0"], "copyleft"),
        f"{spdx_tag} MIT AND LicenseRef-Own": (["MIT"], "unknown"),
        f"{spdx_tag} {'(' * 5000}MIT-0 OR": (["MIT-0"], "permissive"),
        f"{spdx_tag}\nMIT": ([], None),
        f"{copyright_notice}\n\n{bsd_text}": (["BSD-3-Clause"], "permissive"),
        f"{mpl_text} {random_text(1, 80)} {copyright_notice}": (
            ["MPL-1.1"],
            "copyleft",
        ),
        f"{mpl_text} {random_text(1, 200)} {copyright_notice}": (
            ["All-Rights-Reserved", "MPL-1.1"],
            "proprietary",
        ),
        "Code: MIT License. Pictures: all rights reserved.": (
            ["All-Rights-Reserved", "MIT"],
            "proprietary",
        ),
        copyright_notice: (["All-Rights-Reserved"], "proprietary"),
        "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": (
            ["LGPL-3.0"],
            "copyleft",
        ),
        "GPLv2. See the GNU General Public License for details.": (
            ["GPL-2.0"],
            "copyleft",
        ),
        "License: CC BY-NC 4.0": (["CC-BY-NC-4.0"], "non_commercial"),
        "(CC BY-NC-ND 4.0)": (["CC-BY-NC-ND-4.0"], "non_commercial"),
        "Photo CC BY-SA, sent in cc by mail": (["CC-BY-SA"], "copyleft"),
    }
    actual = scan_licenses(table(spark, enumerate(expected))).collect()
    assert {row.text: (row.licenses, row.strictest_terms) for row in actual} == expected


def test_triggered_scan_matches_brute_force_alignment():
    rng, notice_counts = random.Random(0), set()
    for template in (
        candidate
        for candidate in TEMPLATES
        if not candidate.key_words and len(candidate.text.split()) > 10
    ):
        words, texts = re.findall("[a-z0-9]+", template.text.lower()), []
        for seed in range(12):
            edited_text = replace_random_words(
                " ".join(words), seed, round(len(words) * rng.uniform(0.1, 0.3))
            )
            texts.append(
                f"{random_text(seed, 20)} {edited_text} {random_text(-seed, 20)}".split()
            )
        actual = make_notice_reader([template])(pa.array(map(" ".join, texts)))[
            "notices"
        ].to_pylist()
        for text, notices in zip(texts, actual):
            max_matches = max(
                len(patience_align(words, text[start : start + 2 * len(words)]))
                for start in range(len(text))
            )
            assert [notice["coverage"] for notice in notices] == [
                max_matches / len(words)
            ] * (5 * max_matches >= 4 * len(words))
            notice_counts.add(len(notices))
    assert notice_counts == {0, 1}


def test_detects_adjacent_notices_separately(spark):
    pairs = list(product(LICENSE_VARIANTS, LICENSE_VARIANTS))[::13]
    actual = collect_by_id(
        scan_licenses(
            table(
                spark,
                enumerate(f"{first.text}\n{second.text}" for first, second in pairs),
            )
        )
    )
    for doc_id, pair in enumerate(pairs):
        assert [notice["license"] for notice in actual[doc_id]["notices"]] == [
            template.license for template in pair
        ]


def test_handles_custom_templates_ties_duplicate_rows_and_column_name_collisions(spark):
    # Synthetic licences.
    templates = [
        LicenseTemplate(name, "permissive", "take it and be merry")
        for name in ("Merry-1", "Merry-2")
    ]
    docs = table(spark, [(None, "Take it, and be very merry")] * 2).selectExpr(
        "*", "1 AS notices", "2 AS licenses"
    )
    assert [row.licenses for row in scan_licenses(docs, templates).collect()] == [
        ["Merry-1"]
    ] * 2
    with pytest.raises(ValueError):
        scan_licenses(docs, [LicenseTemplate("Empty", "permissive", "...")])
