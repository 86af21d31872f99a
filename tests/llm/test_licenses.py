import re
import time

import pytest

from featurewright.llm import licenses
from tests.llm.helpers import documents, odd_texts

MIT = """Copyright (c) 2020 Someone
Permission is hereby granted, free of charge, to any person obtaining a copy of this software.

The above copyright notice and this permission notice shall be included in all copies.

The software is provided "as is", without warranty of any kind."""
BSD = """ * Redistribution and use in source and binary forms are permitted:
 *
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
CASES = [
    (MIT, ["MIT"]), (BSD, ["BSD-2-Clause"]),
    ("Licensed under the Apache License, Version 2.0 (the License).", ["Apache-2.0"]),
    ("SPDX-License-Identifier: MPL-2.0", ["MPL-2.0"]),
    ("Published under CC BY-SA 4.0. Then words. Under the GNU General Public License, version 3 or any later version.",
     ["CC-BY-SA-4.0", "GPL-3-or-later"]),
    ("She had a licence to fish.", []), ("The house as is stands there.", []),
]


def test_licences_of_texts(spark):
    texts = [text for text, _ in CASES]
    found = {row.doc_id: [span.license for span in row.spans] for row in licenses.scan_licenses(documents(spark, list(enumerate(texts)))).collect()}
    assert [found[i] for i in range(len(texts))] == [names for _, names in CASES]


def test_rules_take_the_longest_sequence_first():
    third = "Neither name may be used to endorse or promote products."
    assert [x["license"] for x in licenses.match_rules(licenses.sentence_ids(BSD + third))] == ["BSD-3-Clause"]
    lonely = licenses.match_rules(licenses.sentence_ids("Redistributions of source code must retain this notice."))
    assert [x["license"] for x in lonely] == ["unknown"]


def shortest(pattern):
    """Texts that stand for all matches of a pattern: each choice is made, all that is optional is left out."""
    group = re.search(r"\((?:\?:|\?P<v>|(\?!))([^()]*)\)([?*]*)", pattern)
    if group:
        choices = [""] if group[1] or group[3] else group[2].split("|")
        return [text for choice in choices for text in shortest(pattern[:group.start()] + choice + pattern[group.end():])]
    return [re.sub(r"\\b|.\?|\.\*", "", choice) for choice in pattern.split("|")]


@pytest.mark.parametrize("name, pattern", licenses.SENTENCES)
def test_every_known_sentence_has_a_hint(name, pattern):
    assert all(licenses.may_be_known(text) for text in shortest(pattern))


@pytest.mark.parametrize("text, name", [
    ("All rights\nreserved.", "All-Rights-Reserved"), ("This work was placed in the public\n * domain.", "Public-Domain"),
    ("This text is available as CC-BY-SA 4.0.", "CC-BY-SA-4.0"), ("Given away under _CC zero_", "CC-ZERO"),
])
def test_hints_across_line_breaks_and_marks(text, name):
    assert [x["license"] for x in licenses.match_rules(licenses.sentence_ids(text))] == [name]


@pytest.mark.parametrize("text, names", [
    ("Licensed under either of Apache License, Version 2.0 or MIT license", ["Apache-2.0", "MIT"]),
    ("MIT License\nMozilla Public License, version 2.0\nApache License\nISC License", ["MIT", "MPL-2.0", "Apache", "ISC"]),
    ("Under the GNU General Public License or the Apache License, version 2.0, or the Apache License, version 2.0.", ["GPL", "Apache-2.0"]),
    ("SPDX-License-Identifier: (Apache-2.0 OR MIT)\nand more words", ["APACHE-2.0", "MIT"]),
    (MIT.replace(".", "").replace("\n\n", "\n"), ["MIT"]),
])
def test_all_licences_of_a_sentence(text, names):
    assert [x["license"] for x in licenses.match_rules(licenses.sentence_ids(text))] == names


@pytest.mark.parametrize("name, version, end, licence", [
    ("General", "2", ", or (at your option) any later version", "GPL-2-or-later"), ("Lesser General", "2.1", ", or (at your option) any later version", "LGPL-2.1-or-later"),
    ("Affero General", "3", ", or (at your option) any later version", "AGPL-3-or-later"), ("General", "2", "", "GPL-2"),
])
@pytest.mark.parametrize("mark", [";", ","])
def test_version_after_a_semicolon(name, version, end, licence, mark):
    text = f"""This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public
 * License as published by the Free Software Foundation{mark} either version {version} of the License{end}."""
    assert [x["license"] for x in licenses.match_rules(licenses.sentence_ids(text))] == [licence]


def test_odd_texts(spark):
    found = licenses.scan_licenses(documents(spark, list(enumerate(odd_texts())))).collect()
    assert [row.spans for row in found] == [[]] * len(odd_texts())
    assert licenses.scan_licenses(documents(spark, [])).collect() == []


@pytest.mark.parametrize("notice, licence", [
    ("License: MIT", "MIT"), ("License: Apache-2.0", "APACHE-2.0"), ("Licensed under GPLv3", "GPL-3"), ("BSD 3-Clause License", "BSD-3-CLAUSE"),
    ("Creative Commons Attribution 4.0 International License", "CC-BY-4.0"), ("CC0 1.0 Universal", "CC0-1.0"), ("The Unlicense", "Unlicense"),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International", "CC-BY-NC-SA-4.0"), ("LGPL v2.1", "LGPL-2.1"),
])
def test_short_notices(notice, licence):
    for text in (notice, f"Some words before.\n{notice}.\nAnd some after."):
        assert [span["license"] for span in licenses.match_rules(licenses.sentence_ids(text))] == [licence]


def test_prose_about_licences_names_none():
    text = "He lost his driving license: it was in the car. A mitten and a clause. The creative people of the commons met."
    assert {span["license"] for span in licenses.match_rules(licenses.sentence_ids(text))} <= {"unknown"}


def test_repeated_words_take_linear_time():
    began = time.process_time()
    licenses.sentence_ids("copyright " * 100_000)
    assert time.process_time() - began < 20
