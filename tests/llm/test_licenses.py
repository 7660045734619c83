import math
import random
import re
import textwrap
from collections import Counter
from itertools import chain, groupby, pairwise
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, size, transform

from shelfpulse.llm.license_templates import STANDARD_TEXTS, TEMPLATES
from shelfpulse.llm.licenses import PROPRIETARY, scan_licenses
from shelfpulse.llm.wordings import TemplateIndex
from tests.compare import group_limit
from tests.llm import corpora
from tests.llm.corpora import make_df, generate_text

FILES_SCHEMA = "repo string, path string, text string"

MIT = f"MIT License\n\nCopyright (c) 2020 Some Body\n\n{textwrap.fill(STANDARD_TEXTS['MIT'])}"

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the GNU General Public License, version 2.": "GPL-2.0",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
    "Copyright 2021 Some Body. All rights reserved.": "LicenseRef-Proprietary",
    "All rights reserved.\nDistributed under the ISC license": "ISC",
    "Licensed under the Made-Up Proprietary Agreement.": "NOASSERTION",
    "You need a driving licence for that.": None,
}


def as_header(text):
    comment = textwrap.fill(text, 70, initial_indent="# ", subsequent_indent="# ")
    return f"#!/bin/sh\n# Copyright 2019 Some Body\n#\n{comment}\n\necho done\n"


def test_detects_notices_headers_and_license_files(spark, without_python_tasks):
    cases = [
        (f"{i}.txt", f"{generate_text(i, 80)}\n\n{line}", spdx)
        for i, (line, spdx) in enumerate(NOTICES.items())
    ]
    cases += [
        (f"{spdx}.sh", as_header(text), spdx) for spdx, text in STANDARD_TEXTS.items()
    ]
    cases += [
        (f"{spdx}/COPYING.txt", textwrap.fill(text), spdx)
        for spdx, text in STANDARD_TEXTS.items()
    ]
    cases.append(
        (
            "long.txt",
            f"{generate_text(1, 300_000)}\nReleased under the MIT License.",
            "MIT",
        )
    )
    cases.append(("license.py", "pass", None))
    result_df = scan_licenses(
        make_df(spark, [("repo", path, text) for path, text, _ in cases], FILES_SCHEMA)
    )
    assert dict(result_df.select("path", "license").collect()) == {
        path: spdx for path, _, spdx in cases
    }


def test_scores_wrapped_headers_without_line_comment_markers_as_one_passage(
    spark, without_python_tasks
):
    code = "\n".join(f"total_{i} = compute(width, height, {i})" for i in range(200))
    layouts = ["{}", '"""\n{}\n"""', "<!--\n{}\n-->", "/* {} */"]
    files = [("r", "LICENSE", STANDARD_TEXTS["Unlicense"])]
    expected = {}
    for spdx, text in STANDARD_TEXTS.items():
        clauses = re.split(r"(?<=[a-z][.:]) ", text)
        indented = "\n\n".join(
            textwrap.indent(textwrap.fill(clause, 50), " " * 8) for clause in clauses
        )
        for header in (
            textwrap.fill(text, 76),
            indented.replace("\n", "\r\n"),
            text.replace(" ", "\n"),
        ):
            for layout in layouts:
                expected[path := f"{spdx}/{len(files)}"] = (spdx, pytest.approx(1))
                files.append(("r", path, f"{code}\n{layout.format(header)}\n{code}"))
    files.append(
        (
            "r",
            "story.txt",
            textwrap.fill(
                f"{generate_text(1, 80)} You need a driving licence. {generate_text(2, 80)}"
            ),
        )
    )
    rows = (
        scan_licenses(make_df(spark, files, FILES_SCHEMA))
        .where("origin = 'notice'")
        .collect()
    )
    assert {row.path: (row.license, row.score) for row in rows} == expected


@pytest.mark.parametrize("limit", [1000, 5])
def test_files_inherit_from_the_nearest_license_file(spark, limit):
    cases = [
        ("a", "LICENSE", MIT, "MIT", "license_file", ""),
        ("a", None, None, "MIT", "inherited", ""),
        ("a", "./src//deep/x.py", "", "MIT", "inherited", ""),
        ("a", "src/own.py", "Licensed under CC BY 4.0", "CC-BY-4.0", "notice", None),
        ("a", "lib/LICENSE-MIT", MIT, "MIT", "license_file", "lib"),
        (
            "a",
            "lib/LICENSE-ISC.md",
            STANDARD_TEXTS["ISC"],
            "ISC",
            "license_file",
            "lib",
        ),
        ("a", "/lib/a/b/c.py", "code", "ISC AND MIT", "inherited", "lib"),
        ("a", "library/c.py", "code", "MIT", "inherited", ""),
        ("a", "lib/odd/licence", None, "NOASSERTION", "license_file", "lib/odd"),
        ("a", "lib/odd/x", "code", "NOASSERTION", "inherited", "lib/odd"),
        ("b", "lib/x", "code", None, None, None),
        (None, "COPYING", MIT, "MIT", "license_file", ""),
        (None, "x", "code", "MIT", "inherited", ""),
        *[("a", "hot/copy.py", "Released under the MIT License", "MIT", "notice", None)]
        * 20,
        *(("a", f"wide/{i}/x", "code", "MIT", "inherited", "") for i in range(20)),
    ]
    with group_limit(spark, limit):
        files_df = corpora.add_colliding_columns(
            make_df(spark, cases, FILES_SCHEMA), "License", "folder", "own"
        )
        rows = corpora.assert_colliding_columns_preserved(scan_licenses(files_df))
    actual = Counter(
        (row.repo, row.path, row.license, row.origin, row.license_dir) for row in rows
    )
    assert actual == Counter(
        (repo, path, *expected) for repo, path, _, *expected in cases
    )


def test_scores_are_tf_idf_cosine_similarities(spark):
    templates = [
        ("A", "licensed to share and share alike"),
        ("A", "share it"),
        ("B", "licensed to keep and to hide"),
    ]
    notices = [
        "licensed to share",
        "to hide is licensed, to keep is to hide",
        "licensed unknown words",
    ]

    def count_terms(text):
        words = re.findall("[a-z]+", text)
        return Counter([*words, *zip(words, words[1:])])

    def vectorize(text):
        doc_freq = {
            term: len(
                {name for name, template in templates if term in count_terms(template)}
            )
            for term in count_terms(text)
        }
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(3 / (1 + doc_freq[t])))
            for t, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def compute_max_similarity(text):
        template_vectors = [vectorize(template) for _, template in templates]
        return max(
            sum(
                weight * template_vector.get(term, 0)
                for term, weight in vectorize(text).items()
            )
            for template_vector in template_vectors
        )

    result_df = scan_licenses(
        make_df(spark, [("r", text, text) for text in notices], FILES_SCHEMA),
        templates,
        min_score=0,
    )
    assert dict(result_df.select("path", "score").collect()) == pytest.approx(
        {text: compute_max_similarity(text) for text in notices}
    )


def test_file_with_explicit_license_terms_does_not_inherit(spark, without_python_tasks):
    expected = {
        "// Provided under the terms of the GPLv3": "GPL-3.0",
        "// Available under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Shared under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
        "Photos: CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0",
        "// SPDX-License-Identifier: BUSL-1.1": "NOASSERTION",
        "# SPDX-License-Identifier: BSD-4-Clause\nAll rights reserved.": "NOASSERTION",
        "/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */": "GPL-2.0",
        "# SPDX-License-Identifier: MIT AND GPL-3.0": "GPL-3.0 AND MIT",
        "<!-- SPDX-License-Identifier: (LGPL-2.1-or-later OR MIT-0) -->": "LGPL-2.1 OR NOASSERTION",
        "SPDX-License-Identifier: ISC\r\nSPDX-License-Identifier: GPL-2.0+": "GPL-2.0 AND ISC",
        "All rights reserved.\nUse of this file is licensed under a made-up agreement with Some Body": "NOASSERTION",
        "Widget is licensed under whatever you find in LICENSE at the top of its tree": "MIT",
    }
    files = [
        ("r", "LICENSE", MIT),
        *(("r", str(i), f"{header}\nint x = 1;") for i, header in enumerate(expected)),
    ]
    license_by_path = dict(
        scan_licenses(make_df(spark, files, FILES_SCHEMA))
        .select("path", "license")
        .collect()
    )
    assert {
        header: license_by_path[str(i)] for i, header in enumerate(expected)
    } == expected


def test_detects_system_common_licenses(spark):
    spdx_by_filename = {"BSD": "BSD-3-Clause", "Artistic": "NOASSERTION"}
    spdx_by_filename |= {
        name: f"{name}.0" for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    spdx_by_filename |= {
        name: name
        for name in "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 LGPL-2.1 MPL-1.1 MPL-2.0".split()
    }
    texts = {
        path.name: path.read_text()
        for path in Path("/usr/share/common-licenses").glob("*")
        if path.name in spdx_by_filename
    }
    if not texts:
        pytest.skip("this system ships no licence texts")
    files = [(name, "LICENSE", text) for name, text in texts.items()]
    files += [
        (name, "short/LICENSE", text.partition("END OF TERMS")[0])
        for name, text in texts.items()
    ]
    rows = scan_licenses(make_df(spark, files, FILES_SCHEMA)).collect()
    assert {(row.repo, row.license) for row in rows} == {
        (name, spdx_by_filename[name]) for name in texts
    }


def test_scan_matches_reference_implementation_without_pruning(spark):
    def tokenize_lines(text):
        normalized = re.sub(
            r"copyright *(\(c\)|©)? *\d{4}[\d, -]*[^.,;\n]*|(?<=\d)\.0\b",
            " ",
            text.lower(),
        )
        return [
            re.findall(r"[^\W\d_]+|\d+(?:\.\d+)?", line)
            for line in normalized.split("\n")
        ]

    def count_terms(words):
        return Counter([*words, *pairwise(words)])

    tokenized_templates = [
        (name, [*chain(*tokenize_lines(text))]) for name, text in TEMPLATES
    ]
    doc_freq = Counter(
        term
        for _, term in {
            (name, term)
            for name, words in tokenized_templates
            for term in count_terms(words)
        }
    )
    n_licenses = len(dict(tokenized_templates))

    def vectorize(words):
        idf = {
            term: 1 + math.log((1 + n_licenses) / (1 + doc_freq[term]))
            for term in count_terms(words)
        }
        weights = {
            term: (1 + math.log(n)) * idf[term]
            for term, n in count_terms(words).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def extract_passages(text):
        nonempty_lines = [line for line in tokenize_lines(text) if line]
        line_windows = zip(
            [[], *nonempty_lines], nonempty_lines, [*nonempty_lines[1:], []]
        )
        matches_template = [
            sum(
                1 if bigram in doc_freq else -1
                for bigram in pairwise(a[-1:] + b + c[:1])
            )
            >= 0
            for a, b, c in line_windows
        ]
        passage_mask = [
            b or (a and c)
            for a, b, c in zip(
                [False, *matches_template],
                matches_template,
                [*matches_template[1:], False],
            )
        ]
        yield from nonempty_lines
        yield from (
            [*chain(*lines)] for _, lines in groupby(tokenize_lines(text), bool)
        )
        runs = groupby(zip(passage_mask, nonempty_lines), lambda item: item[0])
        yield from (
            [word for _, line in run for word in line]
            for in_passage, run in runs
            if in_passage
        )

    template_vectors = [(name, vectorize(words)) for name, words in tokenized_templates]

    def detect_license(text):
        pairs = (
            (name, passage_vector, template_vector)
            for passage_vector in map(vectorize, extract_passages(text))
            for name, template_vector in template_vectors
        )
        scores = (
            (name, round(sum(a[term] * b[term] for term in a.keys() & b.keys()), 9))
            for name, a, b in pairs
        )
        best_match = min(
            (
                (name == PROPRIETARY, -score, name)
                for name, score in scores
                if score >= 0.6
            ),
            default=None,
        )
        is_overridden = (
            best_match
            and best_match[0]
            and re.search(r"(?i)licensed\W+under|distributed\W+under\W+.*licen", text)
        )
        return (
            (best_match[2], pytest.approx(-best_match[1]))
            if best_match and not is_overridden
            else None
        )

    def generate_noisy_license_text(rng):
        words, noise_rate = (
            rng.choice([*NOTICES, *STANDARD_TEXTS.values()]).replace(":", "").split(),
            rng.random() / 2,
        )
        words = [
            (
                rng.choice(["the", "of", generate_text(rng.random(), 1)])
                if rng.random() < noise_rate
                else word
            )
            for word in words
        ]
        words = [
            *generate_text(rng.random(), rng.randrange(9)).split(),
            "\n",
            *words,
            "\n",
            "the the end",
        ]
        return "".join(
            word + rng.choices([" ", "\n", "\n#\n"], [30, 3, 1])[0] for word in words
        )

    texts = [generate_noisy_license_text(random.Random(seed)) for seed in range(200)]
    rows = scan_licenses(
        make_df(
            spark, [("r", str(i), text) for i, text in enumerate(texts)], FILES_SCHEMA
        )
    ).collect()
    actual = {int(row.path): (row.license, row.score) for row in rows if row.score}
    assert [actual.get(i) for i in range(200)] == list(
        map(detect_license, texts)
    ) and 50 < len(actual) < 150


def test_total_passage_size_is_linear_in_number_of_notices(spark):
    lines = [
        f"package {number} is released under the MIT License"
        for number in range(100_000)
    ]
    passages = TemplateIndex.of(spark, TEMPLATES).passages(col("text"), lit(True), 0.6)
    passage_lengths = (
        make_df(spark, [(1, "\n".join(lines))])
        .select(transform(passages, lambda words: size(words)))
        .first()[0]
    )
    assert len(passage_lengths) >= len(lines) and sum(passage_lengths) <= 4 * 8 * len(
        lines
    )


def test_handles_empty_input(spark):
    assert scan_licenses(make_df(spark, [], FILES_SCHEMA)).collect() == []
