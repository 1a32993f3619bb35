import re
import textwrap
from collections import Counter
from itertools import pairwise
from math import hypot, log, log1p
from random import Random

from pyspark.sql import functions as F

from spinmart.llm.license_templates import HEADERS, read_templates
from spinmart.llm.licenses import UNRECOGNIZED, scan_licenses
from tests.llm.support import paragraph
from tests.support import (
    assert_same_rows,
    create_local_df,
    collect_sorted_rows,
    write_files,
)

FILES_SCHEMA = "repository string, path string, text string"


def make_source_with_header(header):
    lines = [
        "Copyright 2018 Made-Up Ltd. All rights reserved.",
        "",
        *textwrap.wrap(header, 70),
    ]
    return (
        "/*\n"
        + "".join(f" * {line}\n" for line in lines)
        + " */\nint main() { return 0; }\n"
    )


def test_detects_headers_and_notices_anywhere_in_text(spark):
    filler = paragraph(Random(1), 100_000)
    cases = {
        make_source_with_header(re.sub(r"\s+", " ", header)): name
        for name, header in HEADERS.items()
    } | {
        "// SPDX-License-Identifier: LGPL-2.1": "LGPL-2.1",
        "This project is released under the GPLv3.": "GPL-3.0",
        "Code licenced under the GNU General Public Licence v2.0": "GPL-2.0",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        f"{filler}\nLicensed under CC BY 4.0.": "CC-BY-4.0",
        f"{paragraph(Random(2), 80)} Released under the MIT License. And so on.": "MIT",
        "She lost her driving license in the spring.": None,
        filler: None,
        "": None,
        None: None,
    }
    files_df = create_local_df(
        spark,
        FILES_SCHEMA,
        [("r", f"{index:02}", text) for index, text in enumerate(cases)],
    )
    expected = [(f"{index:02}", name) for index, name in enumerate(cases.values())]
    assert_same_rows(scan_licenses(files_df).select("path", "license"), expected)


def test_files_inherit_from_nearest_license_file(spark, without_broadcasts):
    cases = [
        ("r", "LICENSE", HEADERS["MIT"], "MIT", "own", "LICENSE"),
        ("r", "a.c", None, "MIT", "inherited", "LICENSE"),
        ("r", "a.c", None, "MIT", "inherited", "LICENSE"),
        ("r", "a.c", "License: ISC", "ISC", "own", "a.c"),
        (
            "r",
            "lib/COPYING.txt",
            HEADERS["GPL-2.0"],
            "GPL-2.0",
            "own",
            "lib/COPYING.txt",
        ),
        ("r", "lib/LICENSE-MIT", "License: MIT", "MIT", "own", "lib/LICENSE-MIT"),
        ("r", "./lib//x/y/b.c", "", "GPL-2.0", "inherited", "lib/COPYING.txt"),
        ("r", "library/license.c", "", "MIT", "inherited", "LICENSE"),
        ("r", "odd/LICENCE", "Ask us first.", UNRECOGNIZED, "own", "odd/LICENCE"),
        ("r", "odd/c.c", "", UNRECOGNIZED, "inherited", "odd/LICENCE"),
        ("r", None, "", None, None, None),
        ("other", "lib/b.c", "", None, None, None),
        (None, "LICENSE", HEADERS["MIT"], "MIT", "own", "LICENSE"),
        (None, "a.c", "", None, None, None),
    ]
    files_df = create_local_df(spark, FILES_SCHEMA, cases).withColumns(
        {"directory": F.lit(1), "license": F.lit(2)}
    )
    scanned_df = scan_licenses(files_df).drop("similarity")
    assert_same_rows(scanned_df, [(*case[:2], 1, *case[3:]) for case in cases])


def test_similarity_matches_tf_idf_cosine(spark, tmp_path):
    templates = {"X": "red green red", "Y": "green blue"}
    text = "red red green pink"
    write_files(
        tmp_path, {f"{name}.txt": content for name, content in templates.items()}
    )

    def count_terms(content):
        return Counter([*content.split(), *pairwise(content.split())])

    def to_unit_vector(content):
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            t: (1 + log(n)) * log1p(2 / (doc_freq[t] or 1))
            for t, n in count_terms(content).items()
        }
        return {
            term: weight / hypot(*weights.values()) for term, weight in weights.items()
        }

    cosine = sum(
        weight * to_unit_vector(templates["X"]).get(term, 0)
        for term, weight in to_unit_vector(text).items()
    )
    files_df = create_local_df(spark, FILES_SCHEMA, [("r", "LICENSE", text)])
    scanned_df = scan_licenses(files_df, read_templates(spark, str(tmp_path)))
    assert collect_sorted_rows(scanned_df, "license", "similarity") == [
        ("X", round(cosine, 6))
    ]


def test_no_files_and_no_templates(spark):
    templates = create_local_df(spark, "license string, text string", [])
    assert scan_licenses(create_local_df(spark, FILES_SCHEMA, []), templates).isEmpty()
