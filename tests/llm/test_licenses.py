"""Tests for license detection on synthetic documents."""

import random
import textwrap
import tracemalloc
from collections import Counter
from importlib import resources
from itertools import combinations, pairwise

import pytest

from claimstrata.llm.licenses import (
    Template,
    _Matcher,
    scan_licenses,
    load_standard_templates,
    load_templates_from_dir,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    plain_words,
    random_text,
    with_clashing_columns,
)


def dice(left, right):
    left_bigrams, right_bigrams = (
        Counter(pairwise(plain_words(text))) for text in (left, right)
    )
    return (
        2
        * (left_bigrams & right_bigrams).total()
        / (left_bigrams.total() + right_bigrams.total())
    )


def test_identifies_each_standard_template_embedded_in_text(spark):
    rng = random.Random(0)
    templates = load_standard_templates()
    texts = [
        f"{random_text(rng, 30)}. {template.text.upper()}\n{random_text(rng, 30)}"
        for template in templates
    ]
    rows_by_id = collect_by_id(
        scan_licenses(make_documents_df(spark, enumerate(texts)))
    )
    assert [(rows_by_id[i].license, rows_by_id[i].dice) for i in range(len(texts))] == [
        (template.license, 1) for template in templates
    ]


def test_matches_full_license_to_its_end_without_trailing_notice(spark):
    closing_phrases = {
        "Apache-2.0": "END OF TERMS AND CONDITIONS",
        "BSD-2-Clause": "SUCH DAMAGE",
        "BSD-3-Clause": "SUCH DAMAGE",
        "CC0-1.0": "this CC0 or use of the Work",
        "GPL-2.0": "END OF TERMS AND CONDITIONS",
        "GPL-3.0": "END OF TERMS AND CONDITIONS",
        "LGPL-2.1": "END OF TERMS AND CONDITIONS",
        "LGPL-3.0": "Library",
        "MPL-2.0": "attached",
        "Unlicense": "unlicense.org",
    }
    texts = []
    for license_id, phrase in closing_phrases.items():
        full_text = (
            resources.files("claimstrata.llm") / "license_texts" / f"{license_id}.txt"
        ).read_text(encoding="utf-8")
        texts.append(full_text[: full_text.rindex(phrase) + len(phrase)])
    rows_by_id = collect_by_id(
        scan_licenses(make_documents_df(spark, enumerate(texts)))
    )
    for doc_id, license_id in enumerate(closing_phrases):
        assert rows_by_id[doc_id].license == license_id
        assert rows_by_id[doc_id].license_matches[0].end == len(texts[doc_id])


def test_reports_notice_offsets_and_ignores_unknown_licenses(spark):
    text = "Émile wrote this.\nThis program is distributed under the MIT licence. Logo: see below. All rights reserved."
    rows_by_id = collect_by_id(
        scan_licenses(
            make_documents_df(
                spark, [(1, text), (2, "This work is licensed under the Acme License.")]
            )
        )
    )
    assert [
        (match.license, text[match.start : match.end])
        for match in rows_by_id[1].license_matches
    ] == [
        ("MIT", "This program is distributed under the MIT licence"),
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ]
    assert rows_by_id[2].license is None


@pytest.mark.parametrize("min_dice", [0.5, 0.85])
def test_length_bounds_do_not_prune_matching_passages(spark, min_dice):
    rng = random.Random(1)
    templates = [
        Template(str(size), "made up", random_text(rng, size))
        for size in (4, 9, 20, 45)
    ]
    texts = []
    for _ in range(80):
        edited_text = apply_random_edits(
            rng, rng.choice(templates).text, rng.randrange(4)
        )
        words = f"{random_text(rng, 6)} {edited_text} {random_text(rng, 6)}".split()
        texts.append("".join(word + rng.choice("  \n") for word in words))
    rows_by_id = collect_by_id(
        scan_licenses(make_documents_df(spark, enumerate(texts)), templates, min_dice)
    )
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        passages = [
            " ".join(lines[start:end])
            for start, end in combinations(range(len(lines) + 1), 2)
        ]
        best_score = max(
            dice(passage, template.text)
            for passage in passages
            for template in templates
        )
        assert rows_by_id[doc_id].dice == (
            best_score if best_score >= min_dice else None
        )


def test_bigram_overlap_is_capped_at_template_frequency(spark):
    rng = random.Random(3)
    template, *texts = (
        "\n".join(rng.choices(["ka", "ri", "sto"], k=size)) for size in (14, *[30] * 40)
    )
    rows_by_id = collect_by_id(
        scan_licenses(
            make_documents_df(spark, enumerate(texts)),
            [Template("a", "made up", template)],
            0.8,
        )
    )
    for doc_id, text in enumerate(texts):
        best_score = max(
            dice(" ".join(text.split()[start:end]), template)
            for start, end in combinations(range(31), 2)
        )
        assert rows_by_id[doc_id].dice == (best_score if best_score >= 0.8 else None)


def test_templates_from_directory_match_edited_and_rewrapped_licenses(spark, tmp_path):
    rng = random.Random(4)
    license_texts = {
        "GPL-3.0": random_text(rng, 6000),
        "Acme-1.0": random_text(rng, 3000),
    }
    texts = []
    for license_id, license_text in license_texts.items():
        (tmp_path / f"{license_id}.txt").write_text(license_text, encoding="utf-8")
        texts.append(
            "\n".join(
                [
                    random_text(rng, 50),
                    textwrap.fill(apply_random_edits(rng, license_text, 40)),
                    random_text(rng, 50),
                ]
            )
        )
    (tmp_path / "index.json").write_text("{}")
    result_df = scan_licenses(
        make_documents_df(spark, enumerate(texts)),
        load_templates_from_dir(str(tmp_path)),
    ).orderBy("doc_id")
    assert result_df.selectExpr(
        "license", "license_kind", "dice > 0.97", "size(license_matches)"
    ).collect() == [
        ("GPL-3.0", "copyleft", True, 1),
        ("Acme-1.0", "unknown", True, 1),
    ]


def test_preserves_edge_case_long_and_duplicate_rows(spark):
    long_text = random_text(random.Random(2), 200_000) + "\nAll rights reserved." * 500
    docs = with_clashing_columns(
        make_documents_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
        )
    )
    rows = scan_licenses(docs).drop("text").collect()
    assert sorted(len(row.license_matches) for row in rows) == [0] * len(
        EDGE_CASE_TEXTS
    ) + [500, 500]
    assert {(row.dice, row["a.b"], row.result) for row in rows} == {
        (score, "theirs", "theirs") for score in (None, 1)
    }
    assert scan_licenses(docs.limit(0)).count() == 0
    assert scan_licenses(docs, []).filter("license is not null").count() == 0


def test_ties_resolve_to_first_template(spark):
    templates = [
        Template(license_id, "made up", "use it as you like")
        for license_id in ("b", "a")
    ]
    assert (
        scan_licenses(make_documents_df(spark, [(1, "Use it as you like!")]), templates)
        .first()
        .license
        == "b"
    )


def test_memory_is_bounded_when_text_repeats_a_common_template_bigram():
    matcher = _Matcher(load_standard_templates(), {}, 0.85)
    tracemalloc.start()
    (matches,) = matcher.scan(
        ["under the " * 100_000 + "\nSPDX-License-Identifier: MIT"]
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [match.license for match in matches] == ["MIT"] and peak_bytes < 50 << 20
