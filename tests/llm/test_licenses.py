import math
import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from foliovec.llm.license_templates import TEMPLATES
from foliovec.llm.licenses import CUE_PATTERN, scan_licenses
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)

FILES_SCHEMA = "doc_id long, path string, text string"
# The copyright holders in these test files are fictional.
COPYRIGHT_NOTICE = (
    "Copyright (c) 2021 Example Authors and Friends. All rights reserved."
)


def as_comment(text: str, prefix: str) -> str:
    return "".join(
        f"{prefix} {line}\n"
        for line in [COPYRIGHT_NOTICE, "", *textwrap.wrap(text, 70)]
    )


def run_license_scan(spark, files: list[tuple], **scan_options) -> list:
    files_df = spark.createDataFrame(
        [(n, *file[:2]) for n, file in enumerate(files)], FILES_SCHEMA
    )
    files_df = with_conflicting_columns(
        files_df, "license", "score", "directory", "notice"
    )
    return scan_licenses(files_df, **scan_options).orderBy("doc_id").collect()


def test_identifies_each_template_regardless_of_position(spark):
    cases = [
        ("a.py", as_comment(text, prefix) + "import os\n", name)
        for name, texts in TEMPLATES.items()
        for text, prefix in zip(texts, ["#", " *", "//", "--"], strict=False)
        if len(text) > 100
    ]
    cases += [
        ("a", f"{random_text(1, 99)}\n{t}", name)
        for name in TEMPLATES
        for t in TEMPLATES[name]
    ]
    cases += [
        ("b.txt", "Released under the MIT License.\nText.", "MIT"),
        (
            "c.txt",
            f"{random_text(2, 100_000)}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
        ),
        (
            "d.txt",
            "It is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        (
            "e.txt",
            "A driving license is needed, and permission to park under the bridge.",
            None,
        ),
        (
            "g.py",
            f'"""\n{textwrap.fill(TEMPLATES["MIT"][0])}\n"""\n\nimport os\n',
            "MIT",
        ),
        ("f.py", "# comment\n" * 50_000, None),
    ]
    assert [row.license for row in run_license_scan(spark, cases)] == [
        case[2] for case in cases
    ]


def test_detects_templates_at_any_wrap_width(spark):
    cases = [
        (
            "a.txt",
            f"{random_text(1, 50)}\n\n{textwrap.fill(text, width)}\n\n{random_text(2, 50)}",
            name,
        )
        for name, texts in TEMPLATES.items()
        for text in texts
        for width in (30, 118, 132, 400)
    ]
    assert [row.license for row in run_license_scan(spark, cases)] == [
        case[2] for case in cases
    ]


def test_restricted_files_never_inherit_permissive_license(spark):
    gpl_notice = "licensed under the GNU General Public License, version 3"
    expected_by_text = {
        "(c) 2021 Example Inc, all rights reserved": "LicenseRef-Proprietary",
        f"Copyright 2020 Example Inc, {gpl_notice}": "GPL-3.0",
        "// SPDX-License-Identifier: BUSL-1.1": "NOASSERTION",
        "// SPDX-License-Identifier: MIT AND BUSL-1.1": "NOASSERTION",
        "Licensed under the Example Evaluation Terms, for research only.": "NOASSERTION",
        "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
        "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        f"{random_text(1, 60)} Licensed under the MIT License. {random_text(2, 60)}": "MIT",
        f"{COPYRIGHT_NOTICE} Licensed under the MIT License - see the file beside this one.": "MIT",
        "Ask for permission before you apply for a fishing license.": "Apache-2.0",
    }
    files = [
        ("LICENSE", TEMPLATES["Apache-2.0"][1]),
        *(("a", text) for text in expected_by_text),
    ]
    assert [row.license for row in run_license_scan(spark, files)[1:]] == list(
        expected_by_text.values()
    )


def test_random_directory_tree_matches_reference_tf_idf_and_ancestor_lookup(spark):
    def count_terms(text):
        words = re.findall("[a-z0-9]+", text.lower())
        return Counter([*words, *pairwise(words)])

    def compute_tf_idf(text):
        counts = count_terms(text).items()
        return {
            t: (1 + math.log(n)) * (1 + math.log(num_templates / (doc_freq[t] or 1)))
            for t, n in counts
        }

    def find_best_match(text):
        text_vec, matches = compute_tf_idf(text), []
        for name, template_vec in template_vectors:
            overlap = sum(
                w * template_vec.get(t, 0) for t, w in text_vec.items()
            ) / math.hypot(*template_vec.values())
            if (score := overlap / math.hypot(*text_vec.values())) >= 0.6:
                matches.append(
                    (-round(overlap, 9), name, pytest.approx(score, abs=1e-6))
                )
        return min(matches)[1:] if matches else ("NOASSERTION", None)

    rng = random.Random(0)
    templates = [
        (name, text) for name, variants in TEMPLATES.items() for text in variants
    ]
    num_templates = len(templates)
    doc_freq = Counter(term for _, text in templates for term in count_terms(text))
    template_vectors = [(name, compute_tf_idf(text)) for name, text in templates]
    folders = {
        "".join(rng.choices(["a/", "b/", "ab/"], k=1 + n % 4)) for n in range(120)
    }
    licenses = {}
    for folder in rng.sample(sorted(folders), 25):
        words = re.findall(r"(?!under|Identifier)\b\w+", rng.choice(templates)[1])
        licenses[folder] = apply_random_edits(
            " ".join(words), len(licenses), edits=rng.randrange(4)
        )

    files = [(f"{folder}LICENSE", text) for folder, text in licenses.items()]
    for row in run_license_scan(
        spark, files + [(f"{folder}code.c", random_text(1, 9)) for folder in folders]
    ):
        ancestor = max(
            (f for f in licenses if row.path.startswith(f)), key=len, default=None
        )
        expected = (
            (*find_best_match(licenses[ancestor]), f"{ancestor}LICENSE")
            if ancestor
            else (None,) * 3
        )
        assert (row.license, row.score, row.evidence_path) == expected


def test_score_is_tf_idf_cosine_similarity(spark):
    templates = {
        "A": ["license to copy and to share"],
        "B": ["license to read only", "no license"],
    }
    text = "A license to copy, copy and share"

    def count_terms(passage):
        words = re.findall("[a-z]+", passage.lower())
        return Counter([*words, *pairwise(words)])

    def vectorize(passage):
        template_terms = [
            count_terms(variant)
            for variants in templates.values()
            for variant in variants
        ]
        idf = {
            t: 1 + math.log(3 / (sum(t in terms for terms in template_terms) or 1))
            for t in count_terms(passage)
        }
        weights = {
            t: (1 + math.log(count)) * idf[t]
            for t, count in count_terms(passage).items()
        }
        return {
            t: weight / math.hypot(*weights.values()) for t, weight in weights.items()
        }

    cosine = sum(
        weight * vectorize(templates["A"][0]).get(t, 0)
        for t, weight in vectorize(text).items()
    )
    (row,) = run_license_scan(spark, [("a", text)], templates=templates, threshold=0.1)
    assert (row.license, row.score) == ("A", pytest.approx(cosine, abs=1e-6))


def test_inherits_from_nearest_license_file(spark, as_if_large):
    mit, bsd = (
        f"{COPYRIGHT_NOTICE}\n\n{TEMPLATES[name][0]}"
        for name in ("MIT", "BSD-3-Clause")
    )
    cases = [
        ("app/LICENSE", mit, "MIT", "app/LICENSE", "license_file"),
        ("app/COPYING.md", mit, "MIT", "app/COPYING.md", "license_file"),
        (
            "app/lib/license.txt",
            bsd,
            "BSD-3-Clause",
            "app/lib/license.txt",
            "license_file",
        ),
        (
            "app/own/LICENSE",
            "Ask us first.",
            "NOASSERTION",
            "app/own/LICENSE",
            "license_file",
        ),
        ("app/own/a", "", "NOASSERTION", "app/own/LICENSE", "inherited"),
        (
            "app/lib/x/y/z.c",
            "int z;",
            "BSD-3-Clause",
            "app/lib/license.txt",
            "inherited",
        ),
        ("app/library/license.py", "pass", "MIT", "app/COPYING.md", "inherited"),
        (
            "app/lib/v.c",
            "// SPDX-License-Identifier: MPL-2.0",
            "MPL-2.0",
            "app/lib/v.c",
            "header",
        ),
        ("apple/a", "text", None, None, "none"),
        (None, "text", None, None, "none"),
        *(
            ("app/same", text, "MIT", "app/COPYING.md", "inherited")
            for text in EDGE_CASE_TEXTS * 4
        ),
    ]
    actual = [
        (row.license, row.evidence_path, row.origin)
        for row in run_license_scan(spark, cases)
    ]
    assert actual == [case[2:] for case in cases]


def test_root_license_duplicate_rows_and_empty_table(spark):
    rows = [
        (1, "LICENSE", TEMPLATES["ISC"][0]),
        (None, "a/b", None),
        (None, "a/b", None),
    ]
    files_df = spark.createDataFrame([*rows, rows[0]], FILES_SCHEMA)
    assert [row.license for row in scan_licenses(files_df).collect()] == ["ISC"] * 4
    assert scan_licenses(files_df.limit(0)).collect() == []


def test_all_built_in_templates_match_cue_pattern():
    assert all(
        re.search(CUE_PATTERN, text) for texts in TEMPLATES.values() for text in texts
    )


def test_detects_custom_templates_without_cue_keywords(spark):
    # This license text is fictional.
    license_text = (
        "Members of the guild may read and lend this file, but must never sell it."
    )
    files = [
        ("a.py", f"# {license_text}\nimport os\n"),
        ("b.txt", random_text(1, 200)),
        ("c.txt", None),
    ]
    actual = run_license_scan(
        spark, files, templates={"LicenseRef-Guild": [license_text]}
    )
    assert [row.license for row in actual] == ["LicenseRef-Guild", None, None]
