"""Tests for license detection and inheritance. All files and authors are synthetic."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from buzzgauge.llm.license_templates import (
    PROPRIETARY,
    LicenseTemplate,
    standard_templates,
)
from buzzgauge.llm.licenses import UNRECOGNISED, scan_licenses
from tests.comparing import rows
from tests.llm.corpus import documents, make_edge_case_documents, generate_text

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def make_source_files_df(spark, files: dict[str | None, str | None]):
    return documents(spark, enumerate(files.values())).withColumn(
        "path", F.lit(list(files))[F.col("doc_id")]
    )


def test_detects_license_notices_anywhere_in_text(spark):
    header = """/* Copyright 2020 A. Nobody
     *
     * This library is free software; you can redistribute it and/or modify it under the terms of
     * the GNU Lesser General Public Licence as published by the Free Software Foundation; either
     * version 2.1 of the License, or (at your option) any later version.
     */
    int main() {}"""
    expected = {
        header: "LGPL-2.1",
        f"{generate_text(1, 200_000)}\n{APACHE}": "Apache-2.0",
        f"(c) A. Nobody. All rights reserved. {MIT} {generate_text(2, 50)}": "MIT",
        "ALL RIGHTS RESERVED": PROPRIETARY,
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the Homemade License.": None,
        "She studied at MIT and lost her driving license in Boston.": None,
        **{template.text: template.license for template in standard_templates()},
    }
    actual = rows(
        scan_licenses(
            make_source_files_df(
                spark, {f"f{n}": text for n, text in enumerate(expected)}
            )
        ),
        "doc_id",
        "license",
    )
    assert [name for _, name in actual] == list(expected.values())


def test_similarity_matches_tf_idf_cosine(spark):
    texts = ["red green green blue", "red blue yellow", "red", "black white"]
    template = "red red green yellow"
    doc_freq = Counter(word for text in texts for word in set(text.split()))

    def compute_tf_idf(text: str) -> dict[str, float]:
        counts = Counter(re.findall(r"\w+", text))
        return {
            word: (1 + math.log(n)) * (1 + math.log(5 / (1 + doc_freq[word])))
            for word, n in counts.items()
        }

    def cosine_similarity(left: dict, right: dict) -> float:
        return (
            sum(left[w] * right.get(w, 0) for w in left)
            / math.hypot(*left.values())
            / math.hypot(*right.values())
        )

    files_df = make_source_files_df(spark, {text: text for text in texts})
    actual = rows(
        scan_licenses(
            files_df, [LicenseTemplate("Colours", template)], min_cosine=0.01
        ),
        "doc_id",
        "similarity",
    )
    expected = [
        pytest.approx(cosine_similarity(compute_tf_idf(text), compute_tf_idf(template)))
        for text in texts[:3]
    ]
    assert [similarity for _, similarity in actual] == [*expected, None]


def test_files_inherit_license_from_nearest_ancestor_directory(spark, no_broadcasts):
    files = {
        "a/LICENSE": (MIT, "MIT", "own"),
        "a/x/y/deep.c": ("code", "MIT", "inherited"),
        "/a//./odd.c": (None, "MIT", "inherited"),
        "a/x/own.c": (APACHE, "Apache-2.0", "own"),
        "a/x/license.py": ("code", "MIT", "inherited"),
        "a/dual/LICENSE-MIT": (MIT, "MIT", "own"),
        "a/dual/licence.md": (APACHE, "Apache-2.0", "own"),
        "a/dual/z/lib.c": ("code", "Apache-2.0 OR MIT", "inherited"),
        "a/closed/COPYING": ("Ask us first.", UNRECOGNISED, "own"),
        "a/closed/secret.c": ("code", UNRECOGNISED, "inherited"),
        "ab/other.c": ("code", None, "none"),
        "top.c": ("code", None, "none"),
        None: ("code", None, "none"),
    }
    scanned_df = scan_licenses(
        make_source_files_df(spark, {path: text for path, (text, *_) in files.items()})
    )
    actual = {
        path: rest
        for path, *rest in rows(scanned_df, "path", "license", "origin", "license_path")
    }
    assert {path: rest[:2] for path, rest in actual.items()} == {
        path: rest for path, (_, *rest) in files.items()
    }
    assert actual["a/x/y/deep.c"][2] == "a/LICENSE"


def test_handles_edge_cases_under_root_license_and_empty_input(spark):
    path_col = F.when(F.col("doc_id") == 1, "LICENSE").otherwise("same/path")
    files_df = documents(spark, [(1, MIT), *make_edge_case_documents()]).withColumn(
        "path", path_col
    )
    assert rows(scan_licenses(files_df), "license") == [("MIT",)] * files_df.count()
    assert rows(scan_licenses(files_df.limit(0))) == []
