"""Tests for licence detection on notices, full texts and near misses. Copyright holders are fictional."""

import pytest

from dwellgrid.llm.licence_rules import FAMILIES, RULES, SENTENCE_PATTERNS
from dwellgrid.llm.licences import scan_licences
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import make_documents_df

BSD_CLAUSES = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are "
    "permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. The name of Nobody Ltd may not be used to endorse or promote products\n * derived from "
    "this software without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.',
]
MIT = [
    "Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this.",
    "The above copyright notice and this permission notice shall be included in all copies.",
]
CASES = [
    (None, [], "none"),
    ("", [], "none"),
    ("The cat sat under the table at MIT.", [], "none"),
    ("Released under the MIT Licence.", ["MIT"], "permissive"),
    ("junk%%%\nLICENSED!! UNDER!! CC!! BY-NC!! 4.0.", [], "unrecognised"),
    ("junk%%%\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "non_commercial"),
    (
        "Shared under a Creative Commons Attribution-ShareAlike licence",
        ["CC-BY-SA"],
        "copyleft",
    ),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: LGPL-2.1-or-later",
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    (
        "You can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, "
        "or (at your option) any later version.",
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0. Enjoy.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("This is not licensed under the MIT License.", [], "unrecognised"),
    (
        "Copyright 2020 Nobody. All rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    (
        "All rights reserved.\n\n" + "\n * ".join(BSD_CLAUSES),
        ["BSD-3-Clause"],
        "permissive",
    ),
    ("\n".join(BSD_CLAUSES[:3] + BSD_CLAUSES[4:]), ["BSD-2-Clause"], "permissive"),
    (
        "\n".join(
            [
                *BSD_CLAUSES[:3],
                "Redistribution for profit is forbidden.",
                BSD_CLAUSES[4],
            ]
        ),
        [],
        "unrecognised",
    ),
    (" Have fun. ".join(MIT), ["MIT"], "permissive"),
    (" ".join(reversed(MIT)), [], "unrecognised"),
    (
        "Released under GPLv2. "
        + "Filler. " * 100_000
        + "Released under MIT. Released under MIT.",
        ["GPL-2.0-only", "MIT"],
        "copyleft",
    ),
]


@pytest.fixture(scope="module")
def scanned(spark) -> list[dict]:
    docs = make_documents_df(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)]
    )
    return collect_dicts(scan_licences(docs).orderBy("doc_id"))


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licences_by_ordered_sentence_match(scanned, number):
    assert (scanned[number]["licences"], scanned[number]["family"]) == CASES[number][1:]


def test_returns_sentence_labels_for_duplicate_rows_with_null_ids(spark):
    docs = make_documents_df(
        spark, [(None, f"{MIT[0]} Ask for a licence! {MIT[1]}")] * 2
    )
    expected = (None, ["MIT_GRANT", "UNKNOWN", "MIT_CONDITION"], [], "unrecognised")
    assert collect_sorted_tuples(scan_licences(docs)) == [expected] * 2


def test_rules_reference_known_sentence_patterns_and_families():
    assert {
        label.rstrip("?") for rule in RULES for label in rule.sentences.split()
    } <= set(SENTENCE_PATTERNS)
    assert {rule.family for rule in RULES} == set(FAMILIES)
