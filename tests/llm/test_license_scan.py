import math
import random
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from seriesmill.llm.license_scan import UNKNOWN_LICENSE, scan_licenses
from seriesmill.llm.license_templates import LICENSE_HEADERS, PROPRIETARY_LICENSE
from tests.llm.support import collect_by_doc_id, documents, random_text
from tests.support import collect_sorted_tuples

FILES_SCHEMA = "doc_id long, path string, text string"


def test_detects_wrapped_headers_and_short_notices(spark, without_python):
    def make_source_file(header: str) -> str:
        lines = [
            "Copyright (c) 2021 Made Up Ltd.",
            "",
            *textwrap.wrap(" ".join(header.split()), 76),
        ]
        return (
            "\n".join(f"# {line}" for line in lines) + "\n\nimport os\nprint(os.name)\n"
        )

    cases = [
        (make_source_file(header), spdx_id)
        for spdx_id, header in LICENSE_HEADERS.items()
    ] + [
        ("// SPDX-License-Identifier: BSD-3-Clause", "BSD-3-Clause"),
        (
            "Some prose. It is released under the MIT licence. More prose follows.",
            "MIT",
        ),
        (
            "All rights reserved.\nLicensed under the Apache License, Version 2.0.",
            "Apache-2.0",
        ),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("Legal Code\n\nCC0 1.0 Universal", "CC0-1.0"),
        ("Distributed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("You need a driving licence and the owner's permission.", None),
    ]
    files = documents(
        spark, [(n, f"f{n}", text) for n, (text, _) in enumerate(cases)], FILES_SCHEMA
    )
    assert collect_sorted_tuples(
        without_python(scan_licenses(files)), "doc_id", "license"
    ) == list(enumerate(c[1] for c in cases))


def test_prefers_grant_over_reserved_rights_and_project_license_over_bundled(spark):
    bundled_licenses = f"{LICENSE_HEADERS['ISC']}\n{'other words\n' * 6}{LICENSE_HEADERS['MIT']}\n{random_text(random.Random(2), 3000)}"
    rows = [
        (
            1,
            "a.py",
            "# Copyright (c) Made Up Ltd. All rights reserved.\n# Licensed under the MIT License.",
        ),
        (2, "b.py", "# Copyright (c) Made Up Ltd. All rights reserved."),
        (3, "bundle/LICENSE", bundled_licenses),
        (4, "two/COPYING", "All rights reserved."),
        (5, "two/LICENSE", "MIT License"),
        (6, "two/c.py", "code"),
    ]
    actual = collect_by_doc_id(scan_licenses(documents(spark, rows, FILES_SCHEMA)))
    assert [actual[n].license for n in range(1, 7)] == [
        "MIT",
        PROPRIETARY_LICENSE,
        "ISC",
        PROPRIETARY_LICENSE,
        "MIT",
        "MIT",
    ]


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {
        "A": "license to share and to change",
        "B": "license to read only",
        "C": "no copying",
    }
    text = "license to share and to print"

    def count_terms(content: str) -> Counter:
        return Counter([*content.split(), *map(" ".join, pairwise(content.split()))])

    def compute_tf_idf(content: str) -> dict[str, float]:
        doc_freqs = {
            term: sum(term in count_terms(template) for template in templates.values())
            for term in count_terms(content)
        }
        idf = {
            term: 1 + math.log(4 / (1 + n)) if n else 1 for term, n in doc_freqs.items()
        }
        weights = {
            term: (1 + math.log(n)) * idf[term]
            for term, n in count_terms(content).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * compute_tf_idf(templates["A"]).get(term, 0)
        for term, weight in compute_tf_idf(text).items()
    )
    custom_templates = documents(
        spark, [*templates.items(), (None, None)], "license string, text string"
    )
    (actual,) = scan_licenses(
        documents(spark, [(1, "a", text)], FILES_SCHEMA), custom_templates
    ).collect()
    assert (actual.license, actual.similarity) == ("A", pytest.approx(cosine, abs=1e-6))


def test_inherits_from_nearest_license_file_and_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(1), 100_000) + "\npermission\n" * 5000
    long_text += "\n" * 9 + "Released under the ISC License."
    rows = [
        (1, "repo/LICENSE", LICENSE_HEADERS["MIT"]),
        (2, "repo/src/deep/a.py", "code"),
        (3, "repo/vendor/COPYING.txt", LICENSE_HEADERS["GPL-3.0"]),
        (4, "./repo//vendor/lib/b.c", None),
        (5, "repo/vendor/lib/c.c", "SPDX-License-Identifier: Apache-2.0"),
        (6, "repo/vendor2/d.c", ""),
        (7, "repo/foreign/LICENSE.md", "Terms of a kind that nobody has seen."),
        (8, "repo/foreign/e.c", "code"),
        (9, "other/license.py", "code"),
        (10, None, "code"),
        (11, "", long_text),
        (12, "dual/LICENSE-A", "Licensed under CC-BY-SA-4.0"),
        (13, "dual/LICENSE-B", "Licensed under CC-BY-ND-4.0"),
        (None, "dual/f.c", "code"),
    ]
    result = scan_licenses(documents(spark, rows + rows[:2], FILES_SCHEMA))
    assert result.count() == len(rows) + 2
    assert {
        doc_id: (row.license, row.origin, row.stated_in)
        for doc_id, row in collect_by_doc_id(result).items()
    } == {
        1: ("MIT", "own", "repo/LICENSE"),
        2: ("MIT", "inherited", "repo/LICENSE"),
        3: ("GPL-3.0", "own", "repo/vendor/COPYING.txt"),
        4: ("GPL-3.0", "inherited", "repo/vendor/COPYING.txt"),
        5: ("Apache-2.0", "own", "repo/vendor/lib/c.c"),
        6: ("MIT", "inherited", "repo/LICENSE"),
        7: (UNKNOWN_LICENSE, "own", "repo/foreign/LICENSE.md"),
        8: (UNKNOWN_LICENSE, "inherited", "repo/foreign/LICENSE.md"),
        9: (None, None, None),
        10: (None, None, None),
        11: ("ISC", "own", ""),
        12: ("CC-BY-SA-4.0", "own", "dual/LICENSE-A"),
        13: ("CC-BY-ND-4.0", "own", "dual/LICENSE-B"),
        None: ("CC-BY-SA-4.0", "inherited", "dual/LICENSE-A"),
    }


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [], FILES_SCHEMA)).collect() == []
