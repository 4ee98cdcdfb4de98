"""Licence notices in wordings that the classifier has not seen."""

from __future__ import annotations

import random
import re

import pytest

from paddock.llm import license_scan

#: Notices as projects and publishers write them; none is among the examples learned from.
UNSEEN = [
    ("mit", "Distributed under the terms of the MIT licence."),
    ("mit", "## License\n\nMIT © Jane Doe"),
    ("apache", "This software is available under the Apache License 2.0."),
    ("apache", "You may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Neither the name of Foo Inc. nor the names of its contributors may be used to endorse or promote products"),
    ("bsd", "Foo is BSD-licensed."),
    ("isc", "## License\n\nISC"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("gpl", "This plugin is free software, released under the GPLv2 or later."),
    ("gpl", "# This program is free software; you can redistribute it and/or\n# modify it under the terms of the GNU General\n# Public License"),
    ("lgpl", "The library is covered by the LGPL v2.1."),
    ("mpl", "You may use this file under the terms of the MPL 2.0."),
    ("unlicense", "This project is in the public domain under the Unlicense."),
    ("cc0", "All data are provided under a CC0 waiver."),
    ("cc-by", "This is an open access article distributed under the terms of the Creative Commons Attribution License"),
    ("cc-by-sa", "Text is available under the Creative Commons   Attribution-ShareAlike License; additional terms may apply."),
    ("cc-by-nd", "Shared under CC BY-ND 2.0 by the photographer."),
    ("cc-by-nc-sa", "Content on this site is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence"),
    ("cc-by-nc-nd", "This is an open access article under the CC BY-NC-ND license"),
]
MENTIONS = [
    "The MIT License was written at a university in the 1980s.",
    "He drove with an expired driving licence.",
    "The GNU General Public License is a copyleft licence, while BSD is permissive.",
    "Is the Apache License compatible with the GPL?",
    "The city released the report under pressure from the mayor.",
]
SCHEMA = "doc_id long, text string"


def prose(words: int, seed: int) -> str:
    common = "the of and river stone light under green small walk house rain by terms is use available free with a".split()
    return " ".join(random.Random(seed).choices(common, k=words))


@pytest.fixture(scope="module")
def model(spark):
    return license_scan.train(spark.createDataFrame([(i, prose(400, i)) for i in range(60)], SCHEMA))


def test_unseen_wordings_are_found_and_mentions_are_not(spark, model):
    assert not {text for _, text in UNSEEN} & {text for _, text in license_scan.examples()}
    alone = [(i, text) for i, (_, text) in enumerate(UNSEEN)]
    inside = [(100 + i, f"{prose(300, i)}. {text} {prose(200, i)}") for i, (_, text) in enumerate(UNSEEN)]
    others = [(200 + i, text) for i, text in enumerate(MENTIONS)] + [(300 + i, prose(2000, i)) for i in range(20)]
    rows = [*alone, *inside, *others]
    found = license_scan.notices(spark.createDataFrame(rows, SCHEMA), model).collect()
    texts = dict(rows)
    assert all(r.notice in texts[r.doc_id] for r in found)
    wanted = {(start + i, family) for start in (0, 100) for i, (family, _) in enumerate(UNSEEN)}
    pairs = {(r.doc_id, r.license_family) for r in found}
    assert len(pairs & wanted) >= 0.9 * len(wanted), wanted - pairs
    assert pairs <= wanted


def test_two_licences_of_one_text_and_repeats(spark, model):
    both = "Licensed under either of the Apache License, Version 2.0 or the MIT license at your option."
    rows = [(1, both), (2, "Released under the MIT License.\n" * 50), (3, None), (4, ""), (5, " \n\n ")]
    found = license_scan.notices(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert sorted((r.doc_id, r.license_family) for r in found) == [(1, "apache"), (1, "mit"), (2, "mit")]


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    learned = license_scan.train(none)
    assert license_scan.notices(none, learned).count() == 0
    assert license_scan.scan(none, learned).count() == 0


def test_templates_confirm_the_examples_and_none_is_passed_over():
    for family, text in [*license_scan.examples(), *UNSEEN]:
        if family != license_scan.NONE:
            assert re.search(license_scan.template(family), text), (family, text)
            assert re.search(license_scan.TELLING, text), text
