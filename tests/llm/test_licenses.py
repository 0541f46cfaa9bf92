from __future__ import annotations

import re

from starmart.llm.license_rules import IDENTIFIERS, NOTICES, SPELLINGS, license_rules, written
from starmart.llm.licenses import PHRASES, q_license_scan, scan_licenses
from tests.conftest import sf
from tests.llm.common import SCHEMA, documents


def plain_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())
    found = [(i, label) for phrase, label in PHRASES for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


ODD = [None, "", "CC BY", "cc-by cc by\ncc\tBY by", "Apache License apache licensed", "the MIT--License!", "mit 𝒳 license",
       "GNU General Public License GNU", "éapache license", "apache license0", "submit license", "İ MIT LİCENSE mit license",
       "K mit license", "apache license " * 500, "x" * 100_000 + " cc by"]


def check(df, texts):
    got = {r.doc_id: (r.n_words, [tuple(p) for p in r.phrases]) for r in df.collect()}
    assert got == {i: plain_places(t) for i, t in texts}


def test_phrases_match_plain_search(spark):
    check(scan_licenses(documents(spark, ODD, "1 AS plain")), list(enumerate(ODD)))
    docs = spark.read.parquet(sf("sf0.01") + "/documents.parquet")
    check(scan_licenses(docs), [(r.doc_id, r.text) for r in docs.collect()])


def test_contained_matches_are_suppressed(spark):
    texts = ["Licensed under CC BY-NC 4.0.", "This work is licensed under the GNU General Public License, version 3.",
             "SPDX-License-Identifier: Apache-2.0", "Released under the MIT License. All rights reserved.",
             "GNU Lesser General Public License", "Nothing of the kind, with permission."]
    got = [[(d.start, d.end, d.label) for d in r.detections]
           for r in scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got == [[(0, 7, "cc-by-nc")], [(3, 12, "gpl")], [(0, 6, "apache")],
                   [(0, 5, "mit"), (5, 8, "proprietary")], [(0, 5, "lgpl")], []]


def test_every_written_form_gets_its_label(spark):
    notices = [tuple(line.split(" | ")) for line in NOTICES.strip().splitlines()]
    cases = [(label, f"SPDX-License-Identifier: {name}") for label, name in written(IDENTIFIERS)]
    cases += [(label, f"See the terms ({name}).") for label, name in written(SPELLINGS)] + notices
    cases += [("mit", "// SPDX-License-Identifier: MIT"), ("isc", "SPDX-License-Identifier: ISC"),
              ("lgpl", "This library is LGPLv2.1."), ("mpl", "Licensed under MPLv2"),
              ("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivs 3.0")]
    rows = scan_licenses(documents(spark, [text for _, text in cases])).collect()
    got = {r.doc_id: {d.label for d in r.detections} for r in rows}
    assert [(case, got[i]) for i, case in enumerate(cases) if got[i] != {case[0]}] == []


def test_rules_contain_their_required_word():
    rules = license_rules()
    assert len(rules) > 200
    for _, _, word, pattern in rules:
        assert word in re.sub(r"licen\[cs\]e", "license", pattern), (word, pattern)


def test_long_text_full_of_names(spark):
    text = "Apache License, or MIT license; CC BY-NC\n" * 50_000
    row = scan_licenses(documents(spark, [text])).first()
    assert (row.n_words, [tuple(p) for p in row.phrases]) == plain_places(text)
    assert [(d.start, d.end, d.label) for d in row.detections] == [
        (8 * i + start, 8 * i + end, label) for i in range(50_000)
        for start, end, label in ((0, 2, "apache"), (3, 5, "mit"), (5, 8, "cc-by-nc"))]


def test_query_counts_and_places(spark):
    docs = {r.doc_id: r.text for r in spark.read.parquet(sf("sf0.01") + "/documents.parquet").collect()}
    for r in q_license_scan(spark, sf("sf0.01")).collect():
        n_words, found = plain_places(docs[r.doc_id])
        starts = [start for start, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            n_words, len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def test_query_and_empty_table(spark):
    rows = {r.doc_id: r for r in q_license_scan(spark, sf("sf0.01")).collect()}
    assert len(rows) == 1000 and all(0 <= r.score <= 1 for r in rows.values())
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) for r in rows.values() if r.base_labels)
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
