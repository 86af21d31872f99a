"""Licence recognition by sentences and rules.

A text is cut into sentences and each is normalised.  Each known phrase in a
sentence gives an identifier, with the version it names; ordered rules then
match the sequence of identifiers, and the first rule that matches at a place
claims its sentences.  Known sentences that no rule claims are reported as unknown.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurewright.llm.tables import pieces, read

#: Words between a licence and its version, which don't name another licence.
_GAP = r"(?:(?!\b(?:gnu (?:affero |lesser |library )?general|apache|mozilla|eclipse|creative commons|cc|mit|bsd|isc)\b).)*?"
#: Identifiers of normalised sentences; where two overlap, the earlier in this list counts.  A group named v is the version.
SENTENCES = [
    ("spdx", r"spdx-license-identifier:? (?P<v>[a-z0-9.+-]+)"),
    ("named", r"\blicense: ?(?P<v>(?:apache|a?gpl|lgpl|mpl|epl|bsd|cc-by|cc0)-[a-z0-9.+-]*\d[a-z0-9.+-]*|mit|isc|zlib|unlicense)(?![a-z0-9-])"),
    ("gpl-version-or-later", rf"gnu general public license{_GAP}version (?P<v>\d(?:\.\d)?)\b{_GAP}\blater\b"),
    ("lgpl-version-or-later", rf"gnu (?:lesser|library) general public license{_GAP}version (?P<v>\d(?:\.\d)?)\b{_GAP}\blater\b"),
    ("agpl-version-or-later", rf"gnu affero general public license{_GAP}version (?P<v>\d(?:\.\d)?)\b{_GAP}\blater\b"),
    ("agpl-version", rf"gnu affero general public license(?:{_GAP}version (?P<v>\d(?:\.\d)?)\b)?"),
    ("lgpl-version", rf"gnu (?:lesser|library) general public license(?:{_GAP}version (?P<v>\d(?:\.\d)?)\b)?"),
    ("gpl-version", rf"gnu general public license(?:{_GAP}version (?P<v>\d(?:\.\d)?)\b)?"),
    ("or-later", rf"^(?:either )?version (?P<v>\d(?:\.\d)?) of the license\b{_GAP}\blater version"),
    ("of-version", r"^(?:either )?version (?P<v>\d(?:\.\d)?) of the license\b"),
    ("apache-version", rf"apache license(?:{_GAP}version (?P<v>\d(?:\.\d)?)\b)?"),
    ("mpl-version", rf"mozilla public license(?:{_GAP}(?:version|v\.) ?(?P<v>\d(?:\.\d)?)\b)?"),
    ("epl-version", rf"eclipse public license(?:{_GAP}(?:version|v) ?(?P<v>\d(?:\.\d)?)\b)?"),
    ("cc-version", r"\b(?:cc|creative commons)[ -](?P<v>(?:by|zero|0)(?:[ -](?:nc|sa|nd))*(?: \d(?:\.\d)?)?)\b"),
    ("cc-long", r"creative commons attribution(?P<v>(?:[ -](?:noncommercial|sharealike|noderivatives|noderivs))*(?: \d\.\d)?)"),
    ("cc-zero", r"\bcc0(?: (?P<v>\d\.\d))?(?![a-z0-9-])"),
    ("agpl-short", r"\bagpl[ -]?v?(?P<v>\d(?:\.\d)?)\b"), ("lgpl-short", r"\blgpl[ -]?v?(?P<v>\d(?:\.\d)?)\b"), ("gpl-short", r"\bgpl[ -]?v?(?P<v>\d(?:\.\d)?)\b"),
    ("bsd-clause", r"\bbsd (?P<v>[234]-clause)\b"), ("unlicense", r"\bthe unlicense\b"),
    ("mit-name", r"\bmit license|licensed under (?:the )?mit\b"),
    ("bsd-name", r"\b(?P<v>[234]-clause) bsd\b|\bbsd license"),
    ("isc-name", r"\bisc license"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit-notice", r"the above copyright notice and this permission notice shall be included"),
    ("isc-grant", r"permission to use copy modify and(?: or)? distribute this software for any purpose"),
    ("bsd-grant", r"redistribution and use in source and binary forms"),
    ("bsd-source", r"redistributions of source code must retain"),
    ("bsd-binary", r"redistributions in binary form must reproduce"),
    ("bsd-advert", r"all advertising materials mentioning features or use of this software"),
    ("bsd-name-use", r"may be used to endorse or promote products"),
    ("public-domain", r"\b(?:released|dedicated|placed) (?:in|to|into) the public domain"),
    ("as-is", r"software is provided (?:by (?:(?!software is provided).)*?)?as is\b"),
    ("all-rights", r"all rights reserved"),
    ("copyright", r"copyright(?:(?!copyright).)*?\d{4}"),
]
#: Licence by identifier sequence, in the order of trial; {v} stands for the last version that its sentences name.
RULES = [
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-advert", "bsd-name-use"), "BSD-4-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-name-use"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("mit-grant", "mit-notice", "as-is"), "MIT"), (("mit-grant", "mit-notice"), "MIT"), (("isc-grant", "as-is"), "ISC"),
    # The usual notices name the version after a semicolon.
    (("gpl-version", "or-later"), "GPL-{v}-or-later"), (("lgpl-version", "or-later"), "LGPL-{v}-or-later"),
    (("agpl-version", "or-later"), "AGPL-{v}-or-later"),
    (("gpl-version", "of-version"), "GPL-{v}"), (("lgpl-version", "of-version"), "LGPL-{v}"), (("agpl-version", "of-version"), "AGPL-{v}"),
    (("spdx",), "{v}"), (("named",), "{v}"), (("cc-long",), "CC-BY{v}"), (("cc-zero",), "CC0-{v}"), (("agpl-short",), "AGPL-{v}"), (("lgpl-short",), "LGPL-{v}"),
    (("gpl-short",), "GPL-{v}"), (("bsd-clause",), "BSD-{v}"), (("unlicense",), "Unlicense"), (("gpl-version-or-later",), "GPL-{v}-or-later"), (("lgpl-version-or-later",), "LGPL-{v}-or-later"),
    (("agpl-version-or-later",), "AGPL-{v}-or-later"),
    (("agpl-version",), "AGPL-{v}"), (("lgpl-version",), "LGPL-{v}"), (("gpl-version",), "GPL-{v}"), (("apache-version",), "Apache-{v}"),
    (("mpl-version",), "MPL-{v}"), (("epl-version",), "EPL-{v}"), (("cc-version",), "CC-{v}"), (("mit-name",), "MIT"),
    (("bsd-name",), "BSD-{v}"), (("isc-name",), "ISC"), (("isc-grant",), "ISC"), (("public-domain",), "Public-Domain"),
    (("all-rights",), "All-Rights-Reserved"),
]
#: Sentences that go with any licence and aren't unknown text where no rule claims them.
NEUTRAL = {"copyright", "as-is"}

#: Each known sentence holds one of these words or "cc"; what has none needs no closer look.  As single words they are
#: found whatever line breaks and marks stand between them and the next word.
HINTS = ("licen", "copyright", "permission", "redistribution", "reserved", "domain", "commons", "advertising", "endorse", "provided",
         "-clause", "gpl")
#: A sentence with one of these may belong to a licence even if it isn't known.
LEGAL = HINTS[:4]

#: Parts of the long names of Creative Commons licences.
SHORT_NAMES = {"NONCOMMERCIAL": "NC", "SHAREALIKE": "SA", "NODERIVATIVES": "ND", "NODERIVS": "ND"}

#: A tag such as "SPDX-License-Identifier:" or "License:" belongs to what follows it.
_ENDS = re.compile(r"(?<=[.;:!?])(?<!identifier:)(?<!license:)(?<!licence:)\s+|\n\s*\n", re.I)
_MARKS = re.compile(r"[\"'“”‘’`,()/_*#>]|\(c\)|^\s*(?:\d+|[a-z])[.)]\s", re.M)
_CC = re.compile(r"cc(?<![a-z]cc)(?![a-z])")
_KNOWN = [(name, re.compile(pattern)) for name, pattern in SENTENCES]


def normalise(sentence: str) -> str:
    """Lower case without comment marks, list numbers, quotes and punctuation, in single spaces."""
    return " ".join(_MARKS.sub(" ", sentence.lower().replace("licence", "license")).split()).rstrip(".;:!? ")


def may_be_known(text: str) -> bool:
    """False if no known sentence is in the lower-case text."""
    return any(hint in text for hint in HINTS) or _CC.search(text) is not None


#: A tag may join several identifiers; one without digit or hyphen only counts there if it is a usual one.
_SPDX_MORE = re.compile(r" (?:with [a-z0-9.+-]+ )?(?:or|and) ((?=[a-z.+]*[\d-])[a-z0-9.+-]+|(?:mit|isc|zlib|unlicense|ncsa|postgresql|openssl|ruby|curl)\b)")


def known_parts(plain: str) -> list[tuple[str, str]]:
    """Identifier and version of all that is known in a normalised sentence, in order and without overlaps."""
    taken: list[tuple[int, int, str, str]] = []
    for name, pattern in _KNOWN:
        at = 0
        while match := pattern.search(plain, at):
            start, at = match.span()
            over = max((b for a, b, *_ in taken if a < at and start < b), default=0)
            if over:
                at = max(over, start + 1)
                continue
            taken.append((start, at, name, match.groupdict().get("v") or ""))
            while name == "spdx" and (more := _SPDX_MORE.match(plain, at)):
                taken.append((at, more.end(), name, more[1]))
                at = more.end()
    return [(name, version) for _, _, name, version in sorted(taken)]


def sentence_ids(text: str | None) -> list[tuple[str, str, int, int]]:
    """Identifier and version of all that may be about a licence, with start and end of its sentence."""
    if not text or not may_be_known(text.lower()):
        return []
    found = []
    edges = [0, *(end.end() for end in _ENDS.finditer(text)), len(text)]
    for start, end in zip(edges, edges[1:]):
        if not may_be_known(text[start:end].lower()):
            continue
        plain = normalise(text[start:end])
        parts = known_parts(plain)
        if not parts and any(word in plain for word in LEGAL):
            parts = [("unknown", "")]
        found += [(name, version, start, end) for name, version in parts]
    return found


def match_rules(sentences: list[tuple[str, str, int, int]]) -> list[dict]:
    """Apply the rules from the first sentence on; a rule's sentences may have neutral ones between them."""
    found, at = [], 0
    while at < len(sentences):
        for wanted, licence in RULES:
            end, missing = at, list(wanted)
            while end < len(sentences) and missing and (sentences[end][0] == missing[0] or end > at and sentences[end][0] in NEUTRAL):
                if sentences[end][0] == missing[0]:
                    missing.pop(0)
                end += 1
            if not missing:
                version = next((s[1] for s in reversed(sentences[at:end]) if s[1]), "").upper().replace(" ", "-")
                for long, short in SHORT_NAMES.items():
                    version = version.replace(long, short)
                found.append({"license": licence.format(v=version).rstrip("-"), "start": sentences[at][2], "end": sentences[end - 1][3]})
                at = end
                break
        else:
            name, _, start, end = sentences[at]
            if name not in NEUTRAL and name != "unknown":
                found.append({"license": "unknown", "start": start, "end": end})
            at += 1
    # A sentence that names a licence twice gives it once.
    return list({tuple(span.values()): span for span in found}.values())


SPANS = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find the licences that each whole text names or quotes.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per document: ``doc_id, spans`` with ``license, start, end`` (code
    points) in text order.  A text that is null, empty or names no licence has
    no spans; licence sentences that fit no rule give ``unknown``.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            spans = [match_rules(sentence_ids(text)) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, SPANS)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, spans array<struct<license:string,start:int,end:int>>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its licences, once each in alphabetical order, and where they stand."""
    found = scan_licenses(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.array_sort(F.array_distinct("spans.license")).alias("licenses"), "spans")
