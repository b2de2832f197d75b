"""Tests for license detection. All projects, authors and files are synthetic."""

import math
import random
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from signalmine.llm.license_templates import TEMPLATES
from signalmine.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.made_up_texts import prose
from tests.support import assert_same_rows

FILES_DDL = "repo string, path string, text string"
LICENSE_TEXTS = dict(TEMPLATES)
COPYRIGHT_NOTICE = "Copyright (c) 2019 Made Up Makers"
DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS". '
    + prose(0, 110).upper()
)


def make_source_with_header(*paragraphs: str) -> str:
    lines = "\n\n".join(textwrap.fill(paragraph, 72) for paragraph in paragraphs).split(
        "\n"
    )
    return "".join(f" * {line}\n" for line in lines) + " */\n" + prose("code", 300)


def test_identifies_licenses_in_headers_and_notices(spark):
    cases = [
        (make_source_with_header(COPYRIGHT_NOTICE, grant), name)
        for name, grant in LICENSE_TEXTS.items()
    ]
    clauses = (
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace(": 1.", ":|1.")
        .replace(". 2.", ".|2.")
        .split("|")
    )
    cases += [
        (
            make_source_with_header(
                COPYRIGHT_NOTICE, "All rights reserved.", *clauses, DISCLAIMER
            ),
            "BSD-3-Clause",
        ),
        (f"// {COPYRIGHT_NOTICE}. Released under the MIT licence.", "MIT"),
        ("# SPDX-License-Identifier: LGPL-2.1", "LGPL-2.1"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        (
            "This work is licensed under the GNU General Public License, version 2.",
            "GPL-2.0",
        ),
        (
            f"{prose(1, 150_000)}\nLicensed under the Apache License, Version 2.0.",
            "Apache-2.0",
        ),
        (
            "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nTerms",
            "LGPL-3.0",
        ),
        (
            "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses",
            "Apache-2.0",
        ),
        ("Licensed under the Imaginary Friends License, Version 2.0.", UNRECOGNISED),
        ("They lost their driving licence and asked for permission to walk.", None),
        (prose(2, 50), None),
    ]
    files = spark.createDataFrame(
        [("r", str(i), text) for i, (text, _) in enumerate(cases)], FILES_DDL
    )
    expected = [(str(i), name) for i, (_, name) in enumerate(cases)]
    assert_same_rows(scan_licenses(files).select("path", "license"), expected)


def test_detects_license_grant_within_or_after_disclaimer(spark):
    short_disclaimer = (
        'This software is provided "as is", without warranty of any kind.'
    )
    long_disclaimer = (
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO '
        "THIS SOFTWARE. In no event shall the copyright holders be liable for any damages."
    )
    cases = [
        (
            make_source_with_header(f"{disclaimer} {LICENSE_TEXTS[name]} {disclaimer}"),
            name,
        )
        for disclaimer in (short_disclaimer, long_disclaimer, f"{DISCLAIMER}.")
        for name in ("MIT", "ISC", "GPL-3.0")
    ]
    cases += [
        (f"{short_disclaimer} MIT LICENSE", "MIT"),
        ('THE SOFTWARE IS PROVIDED "AS IS", RELEASED UNDER THE MIT LICENSE.', "MIT"),
    ]
    files = [("r", str(i), text) for i, (text, _) in enumerate(cases)]
    files += [
        (
            "r",
            "LICENSE",
            "This software is provided under the Apache License, Version 2.0",
        )
    ]
    rows_by_path = {
        row.path: row
        for row in scan_licenses(spark.createDataFrame(files, FILES_DDL)).collect()
    }
    for i, (_, name) in enumerate(cases):
        assert (rows_by_path[str(i)].license, rows_by_path[str(i)].similarity) == (
            name,
            1.0,
        )
    assert rows_by_path["LICENSE"].license == "Apache-2.0"


def test_files_inherit_from_nearest_license_file(salting_spark):
    mit, isc = (
        f"{COPYRIGHT_NOTICE}\n\n{LICENSE_TEXTS[name]}\n\n{DISCLAIMER}"
        for name in ("MIT", "ISC")
    )
    cases = [
        ("a", "LICENSE", mit, "MIT", "LICENSE", False),
        *[("a", "src/deep/main.c", "int main;", "MIT", "LICENSE", True)] * 50,
        ("a", "/src/./null.c", None, "MIT", "LICENSE", True),
        ("a", "src/license.py", "", "MIT", "LICENSE", True),
        ("a", "src/own.c", "ISC License", "ISC", "src/own.c", False),
        ("a", "vendor/COPYING.txt", isc, "ISC", "vendor/COPYING.txt", False),
        ("a", "vendor/LICENSE", isc, "ISC", "vendor/LICENSE", False),
        ("a", "vendor/x/y.c", "", "ISC", "vendor/COPYING.txt", True),
        ("a", "vendored/y.c", "", "MIT", "LICENSE", True),
        ("a", "own/Licence.md", "Ask us first.", UNRECOGNISED, "own/Licence.md", False),
        ("a", "own/z.c", "", UNRECOGNISED, "own/Licence.md", True),
        ("a", None, "", None, None, None),
        ("b", "src/main.c", "", None, None, None),
        (None, "LICENSE", isc, "ISC", "LICENSE", False),
        (None, "main.c", "", "ISC", "LICENSE", True),
    ]
    files = salting_spark.createDataFrame([case[:3] for case in cases], FILES_DDL)
    scanned_df = scan_licenses(
        files.selectExpr("*", "1 AS folder", "2 AS own", "3 AS license")
    )
    expected = [
        (repo, path, 1, 2, name, 1.0 if name in LICENSE_TEXTS else None, *provenance)
        for repo, path, _, name, *provenance in cases
    ]
    assert_same_rows(scanned_df, expected)


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        ("one", "license one"),
        ("two", "license two"),
        ("twin", "license two"),
    ]
    templates = spark.createDataFrame(templates, "license string, text string")
    files = [("r", "a", "one license one"), ("r", "b", "license two")]
    scanned_df = scan_licenses(
        spark.createDataFrame(files, FILES_DDL), templates, min_similarity=0.1
    )
    rare_idf = 1 + math.log(4 / 2)
    unseen_idf = 1 + math.log(4)
    repeated_tf = 1 + math.log(2)
    cosine = (1 + repeated_tf * rare_idf**2 + rare_idf**2) / math.hypot(
        1, rare_idf, rare_idf
    )
    cosine /= math.hypot(1, repeated_tf * rare_idf, rare_idf, unseen_idf)
    actual = sorted(
        map(tuple, scanned_df.select("path", "license", "similarity").collect())
    )
    assert actual == [
        ("a", "one", pytest.approx(cosine)),
        ("b", "twin", pytest.approx(1)),
    ]


def test_files_with_restrictive_terms_do_not_inherit_parent_license(spark):
    cc_template = (
        "This work is licensed under a Creative Commons Attribution-{} License."
    )
    cases = [
        ("// SPDX-License-Identifier: BUSL-1.1", "BUSL-1.1"),
        ("/* SPDX-License-Identifier: BSD-4-Clause */", "BSD-4-Clause"),
        ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
        ("# SPDX-License-Identifier: SSPL-1.0", UNRECOGNISED),
        ("# SPDX-License-Identifier: MIT AND CC-BY-NC-4.0", UNRECOGNISED),
        (
            make_source_with_header(
                "SPDX-License-Identifier: MIT-advertising", LICENSE_TEXTS["MIT"]
            ),
            UNRECOGNISED,
        ),
        ("Licensed under CC BY-NC-ND 4.0.", "CC-BY-NC-ND-4.0"),
        (cc_template.format("ShareAlike 3.0 Unported"), "CC-BY-SA-3.0"),
        (
            cc_template.format("NonCommercial-NoDerivatives 4.0 International"),
            "CC-BY-NC-ND-4.0",
        ),
        (
            make_source_with_header(
                cc_template.format("NonCommercial-NoDerivs 3.0 Unported")
            ),
            "CC-BY-NC-ND-3.0",
        ),
        (cc_template.format("NonCommercial 2.5 Generic"), UNRECOGNISED),
        (
            make_source_with_header(
                LICENSE_TEXTS["GPL-3.0"].replace("version 3", "version 4")
            ),
            UNRECOGNISED,
        ),
        (
            make_source_with_header(LICENSE_TEXTS["MPL-2.0"].replace("2.0", "1.0")),
            UNRECOGNISED,
        ),
        (
            make_source_with_header(
                LICENSE_TEXTS["Apache-2.0"].lower().replace("apache", "campus")
            ),
            UNRECOGNISED,
        ),
        (
            make_source_with_header(
                LICENSE_TEXTS["MIT"], "It may not be used for commercial purposes."
            ),
            UNRECOGNISED,
        ),
        (
            make_source_with_header(
                LICENSE_TEXTS["Apache-2.0"], "The Commons Clause applies too."
            ),
            UNRECOGNISED,
        ),
        (
            "Licensed under the Made Up License.\n\nParts are\nunder the MIT License.",
            UNRECOGNISED,
        ),
        ("For non-commercial use only.", UNRECOGNISED),
        ("Proprietary and confidential.", UNRECOGNISED),
        ("License: ask us", UNRECOGNISED),
        (make_source_with_header("For internal use only."), UNRECOGNISED),
        (
            make_source_with_header(
                LICENSE_TEXTS["MIT"], "For research purposes only."
            ),
            UNRECOGNISED,
        ),
        (
            make_source_with_header(
                "Unauthorized copying of this file is strictly prohibited."
            ),
            UNRECOGNISED,
        ),
        (
            make_source_with_header("This file may not be copied or passed on."),
            UNRECOGNISED,
        ),
        (make_source_with_header("DO NOT DISTRIBUTE"), UNRECOGNISED),
        (make_source_with_header("This code is GPLv3."), UNRECOGNISED),
        (
            make_source_with_header(
                LICENSE_TEXTS["GPL-2.0"], "Otherwise you may not distribute this."
            ),
            "GPL-2.0",
        ),
        (
            make_source_with_header(
                "We do not distribute rows evenly, and use only one task."
            ),
            "MIT",
        ),
        (make_source_with_header("Unauthorized users get an error."), "MIT"),
        (
            make_source_with_header(
                "Use is governed by a license that can be found in the LICENSE file."
            ),
            "MIT",
        ),
        ("They lost their driving licence.", "MIT"),
    ]
    files = [("r", str(i), text) for i, (text, _) in enumerate(cases)]
    scanned_df = scan_licenses(
        spark.createDataFrame(
            [*files, ("r", "LICENSE", LICENSE_TEXTS["MIT"])], FILES_DDL
        )
    )
    actual = {row.path: (row.license, row.inherited) for row in scanned_df.collect()}
    for i, (text, name) in enumerate(cases):
        assert actual[str(i)] == (name, name == "MIT"), text


def test_random_file_trees_match_reference_tf_idf_and_inheritance(salting_spark):
    rng = random.Random(0)
    words = prose("terms", 14).split()
    template_tokens = {f"L{i}": ["license", *rng.choices(words, k=8)] for i in range(6)}

    def count_terms(tokens: list[str]) -> Counter:
        return Counter([*tokens, *pairwise(tokens)])

    doc_freq = Counter(
        term for template in template_tokens.values() for term in count_terms(template)
    )

    def compute_normalized_tf_idf(tokens: list[str]) -> dict:
        weights = {
            term: (1 + math.log(n))
            * (1 + math.log((1 + len(template_tokens)) / (1 + doc_freq[term])))
            for term, n in count_terms(tokens).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def match_license(tokens: list[str]) -> tuple | None:
        file_vector = compute_normalized_tf_idf(tokens)
        cosine, name = max(
            (
                sum(
                    w * file_vector.get(term, 0)
                    for term, w in compute_normalized_tf_idf(template).items()
                ),
                name,
            )
            for name, template in template_tokens.items()
        )
        return (name, cosine) if cosine >= 0.7 else None

    files = {("bare", "main.c"): []}
    for i in range(400):
        name = "LICENSE" if rng.random() < 0.1 else f"{i}.c"
        first, *rest = rng.choice(list(template_tokens.values()))
        tokens = [
            first,
            *(rng.choice(words) if rng.random() < 0.2 else word for word in rest),
        ]
        path = (*rng.choices("abc", k=rng.randint(1, 5)), name)
        files[path] = tokens if name == "LICENSE" or rng.random() < 0.3 else []
    expected = []
    for path, tokens in files.items():
        ancestor_licenses = [
            (*path[:depth], "LICENSE") for depth in range(len(path) - 1, 0, -1)
        ]
        source = (
            path
            if match_license(tokens)
            else next(filter(files.__contains__, ancestor_licenses), None)
        )
        license_fields = (None,) * 4
        if source:
            license_match = match_license(files[source]) or (UNRECOGNISED, None)
            license_fields = (*license_match, "/".join(source[1:]), source != path)
        expected.append((path[0], "/".join(path[1:]), *license_fields))

    rows = [
        (path[0], "/".join(path[1:]), " ".join(tokens))
        for path, tokens in files.items()
    ]
    templates = [
        (name, " ".join(template)) for name, template in template_tokens.items()
    ]
    templates = salting_spark.createDataFrame(templates, "license string, text string")
    assert_same_rows(
        scan_licenses(salting_spark.createDataFrame(rows, FILES_DDL), templates),
        expected,
    )
    assert {row[2] for row in expected} == {*template_tokens, UNRECOGNISED, None}


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(spark.createDataFrame([], FILES_DDL)).count() == 0
