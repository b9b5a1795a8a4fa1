"""Licences from notices and from folders.  The files are made up for the test."""

import math
import re
from collections import Counter

import pytest

from wardline.llm import license_scan
from wardline.llm.license_texts import HEADERS, TEXTS

FILES = [
    ("LICENSE", "Apache License\nVersion 2.0\nLicensed under the Apache License, Version 2.0."),
    ("a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."),
    ("a/b/c/deep.txt", "plain text"),
    ("a/b/own.txt", "text\nReleased under the MIT License."),
    ("a/other.txt", None),
    ("ab/near.txt", ""),
    ("ab/cc.txt", "Licensed under CC BY-NC 4.0."),
    ("ab/talk.txt", "my driving license was renewed by the city office last week"),
    (None, "no path"),
]


def test_notices_and_inheritance(spark):
    docs = spark.createDataFrame([(*row, "x", 1) for row in FILES + FILES[2:3]], "path string, text string, licence string, own int")
    rows = license_scan.scan(docs).collect()
    assert len(rows) == len(FILES) + 1
    assert {r.path: (r.licence, r.found_in) for r in rows} == {
        "LICENSE": ("Apache-2.0", None),
        "a/b/COPYING": ("GPL-3.0", None),
        "a/b/c/deep.txt": ("GPL-3.0", "a/b"),
        "a/b/own.txt": ("MIT", None),
        "a/other.txt": ("Apache-2.0", ""),
        "ab/near.txt": ("Apache-2.0", ""),
        "ab/cc.txt": ("CC-BY-NC-4.0", None),
        "ab/talk.txt": ("Apache-2.0", ""),
        None: (None, None),
    }


def test_no_files(empty):
    assert license_scan.scan(empty, "doc").count() == 0


def commented(text, mark):
    return "\n".join(f"{mark} {line}".rstrip() for line in text.strip().splitlines())


def licences_of(spark, files):
    found = license_scan.scan(spark.createDataFrame(files, "path string, text string")).collect()
    return {r.path: r.licence for r in found}


@pytest.mark.parametrize("mark", ["#", " *", "//"])
def test_headers_of_source_files(spark, mark):
    files = [(f"{i}/{licence}.src", commented(f"Copyright 2020 A. Writer\n\n{text}", mark) + "\nint main() { return 0; }") for i, (licence, text) in enumerate(HEADERS + TEXTS)]
    assert licences_of(spark, files) == {path: path.split("/")[1].removesuffix(".src") for path, _ in files}


def test_whole_licence_files(spark):
    files = [(f"{licence}/LICENSE", f"Copyright (c) 2020, A. Writer\n{text}") for licence, text in TEXTS]
    files += [
        ("GPL-3.0/COPYING", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Everyone is permitted to copy this license document."),
        ("GPL-2.0/COPYING", "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\nThe licenses for most software are designed to take away your freedom to share."),
        ("Apache-2.0/LICENSE.txt", "   Apache License\n   Version 2.0, January 2004\n   http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS"),
        ("MPL-2.0/LICENSE", "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions"),
        ("MIT/notes.txt", "We wrote this over the winter. This tool is released under the MIT License. Come and help us with the docs, they are thin."),
    ]
    assert licences_of(spark, files) == {path: path.split("/")[0] for path, _ in files}


def test_files_without_a_path_and_with_a_shared_one(spark):
    files = [(None, "Released under the MIT License."), ("a/x.txt", "Licensed under CC BY 4.0."), ("a/x.txt", "nothing here")]
    rows = license_scan.scan(spark.createDataFrame(files, "path string, text string")).collect()
    assert sorted((r.path or "", r.licence or "") for r in rows) == [("", "MIT"), ("a/x.txt", ""), ("a/x.txt", "CC-BY-4.0")]


def test_cosines_match_plain_python(spark):
    # sentences made up for the test
    lines = ["Released under the MIT License 2", "Licensed under the Mozilla Public Licence", "license license of the house", "Copyright by nobody at all"]
    texts = dict.fromkeys([*lines, *(text for _, text in license_scan.TEMPLATES)])
    counts = {text: Counter(re.findall(license_scan.TERM, text.lower())) for text in texts}
    rarity = Counter(term for terms in counts.values() for term in terms)
    weights = {text: {t: n * (1 + math.log((len(texts) + 1) / (rarity[t] + 1))) for t, n in terms.items()} for text, terms in counts.items()}

    def cosine(a, b):
        norms = [math.sqrt(sum(x * x for x in weights[text].values())) for text in (a, b)]
        return sum(w * weights[b].get(t, 0) for t, w in weights[a].items()) / norms[0] / norms[1]

    best = [max((cosine(line, text), licence) for licence, text in license_scan.TEMPLATES) for line in lines]
    found = license_scan.scan(spark.createDataFrame([(str(i), line) for i, line in enumerate(lines)], "path string, text string")).orderBy("path").collect()
    for row, (score, licence) in zip(found, best):
        assert row.licence == (licence if score >= license_scan.MIN_COSINE else None)
        assert row.cosine is None or abs(row.cosine - score) < 1e-9
