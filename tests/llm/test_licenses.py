"""Tests for license detection and inheritance in a directory tree. All files are synthetic."""

import math
import random
from collections import Counter

import pytest

from seqledger.llm.license_templates import ALL_RIGHTS_RESERVED, LicenseTemplate
from seqledger.llm.licenses import scan_licenses
from tests.llm.corpora import apply_random_edits, frame, random_words, collect_by_doc_id

FILES_SCHEMA = "doc_id long, path string, text string"

GPL_HEADER = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
#
import sys
"""
BSD_HEADER = """/*
 * Copyright (c) 2020 Example Ltd.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
"""
BSD_THIRD_CLAUSE = """ * 3. Neither the name of Example nor the names of its contributors
 *    may be used to endorse or promote products derived from this software
 *    without specific prior written permission.
 */
"""
LICENSE_BY_NOTICE = {
    GPL_HEADER: "GPL-2.0",
    GPL_HEADER.replace("version 2", "version 3").replace("\n", "\r\n"): "GPL-3.0",
    BSD_HEADER: "BSD-2-Clause",
    BSD_HEADER + BSD_THIRD_CLAUSE: "BSD-3-Clause",
    "// SPDX-License-Identifier: MPL-2.0\nfn main() {}": "MPL-2.0",
    "lorem ipsum\n" * 30_000 + "Released under the MIT licence": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
    "This work is licensed under CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
    GPL_HEADER.replace("GNU General", "GNU Library General"): "LGPL-2.0",
    "MOZILLA PUBLIC LICENSE\nVersion 1.1": "MPL-1.1",
    **{
        f"# SPDX-License-Identifier: {name}": name
        for name in ("BUSL-1.1", "SSPL-1.0", "EPL-2.0")
    },
    GPL_HEADER.replace("version 2", "version 1"): None,
    BSD_THIRD_CLAUSE: None,
    "A poem.\nAll rights reserved.": ALL_RIGHTS_RESERVED,
    "She studied at MIT and lost her driving license there.": None,
    "Mit.": None,
    "": None,
    None: None,
}


def test_detects_license_notices_at_any_position(spark):
    files = [
        (doc_id, f"f{doc_id}.txt", text)
        for doc_id, text in enumerate(LICENSE_BY_NOTICE)
    ]
    actual = collect_by_doc_id(
        scan_licenses(frame(spark, [*files, files[0]], FILES_SCHEMA)), "license"
    )
    assert actual == {
        doc_id: (name,) for doc_id, name in enumerate(LICENSE_BY_NOTICE.values())
    }


def test_inherits_from_nearest_ancestor_license_file(spark):
    mit = "MIT License"
    apache = "Licensed under the Apache License, Version 2.0."
    expected_by_file = {
        (1, "LICENSE", mit): ("MIT", "own", 1),
        (2, "main.py", "code"): ("MIT", "inherited", 1),
        (3, "lib/COPYING.md", apache): ("Apache-2.0", "own", 3),
        (4, "/lib//deep/er/x.py", None): ("Apache-2.0", "inherited", 3),
        (5, "library/x.py", "code"): ("MIT", "inherited", 1),
        (6, "lib/own/license.py", GPL_HEADER): ("GPL-2.0", "own", 6),
        (7, "lib/own/beside.py", "code"): ("Apache-2.0", "inherited", 3),
        (8, "vendor/LICENSE", "Ask us first."): ("NOASSERTION", "own", 8),
        (9, "vendor/x.py", "code"): ("NOASSERTION", "inherited", 8),
        (0, "lib/LICENSE", ""): ("NOASSERTION", "own", 0),
        (10, "lib/LICENSE-MIT", mit): ("MIT", "own", 10),
        (11, None, "code"): (None, "none", None),
    }
    result_df = scan_licenses(
        frame(
            spark, [*expected_by_file, (None, "library/LICENSE", apache)], FILES_SCHEMA
        )
    )
    expected = {
        doc_id: license_info for (doc_id, *_), license_info in expected_by_file.items()
    }
    assert collect_by_doc_id(result_df, "license", "origin", "declared_by") == expected


def test_unrecognized_notice_blocks_inheritance(spark):
    notices = [
        "// SPDX-License-Identifier: Made-Up-1.0",
        "This file is licensed under the Proprietary License.",
        "This work is not licensed under the MIT License.",
        "Released under the Apache License, Version 1.1.",
        "Licensed under CC BY-SA 3.0.",
    ]
    files = [
        (-1, "LICENSE", "MIT License"),
        *((n, "x.py", text) for n, text in enumerate(notices)),
    ]
    actual = collect_by_doc_id(
        scan_licenses(frame(spark, files, FILES_SCHEMA)), "license"
    )
    assert actual == {-1: ("MIT",)} | dict.fromkeys(
        range(len(notices)), ("NOASSERTION",)
    )


def test_inheritance_matches_recursive_lookup_on_random_tree(spark):
    rng = random.Random(9)
    license_texts = {
        "MIT": "MIT License",
        "ISC": "ISC License",
        "NOASSERTION": "Ask us first.",
    }
    folders = [
        tuple(rng.choices(["a", "b", "ab"], k=rng.randint(1, 5))) for _ in range(300)
    ]
    license_by_folder = {
        folder: rng.choice(list(license_texts))
        for folder in rng.sample(sorted(set(folders)), 25)
    }
    files = [
        (n, "/".join([*folder, "x.py"]), "code") for n, folder in enumerate(folders)
    ]
    files += [
        (-n, "/".join([*folder, "LICENSE"]), license_texts[name])
        for n, (folder, name) in enumerate(license_by_folder.items(), start=1)
    ]

    def resolve_license(folder: tuple) -> str | None:
        return license_by_folder.get(folder) or (
            resolve_license(folder[:-1]) if folder else None
        )

    actual = collect_by_doc_id(
        scan_licenses(frame(spark, files, FILES_SCHEMA)).where("doc_id >= 0"), "license"
    )
    assert actual == {n: (resolve_license(folder),) for n, folder in enumerate(folders)}


def test_cosine_similarity_matches_brute_force(spark):
    rng = random.Random(8)
    template_words = [random_words(rng, 14, vocabulary=60) for _ in range(8)]
    texts = [
        apply_random_edits(rng, rng.choice(template_words), rng.randrange(16))
        for _ in range(150)
    ]
    doc_freqs = Counter(word for words in template_words for word in set(words))

    def compute_tfidf(words: list[str]) -> dict[str, float]:
        weights = {
            word: (1 + math.log(n)) * (1 + math.log(9 / (1 + max(doc_freqs[word], 1))))
            for word, n in Counter(words).items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    def find_best_match(words: list[str]) -> tuple:
        cosine, template_index = max(
            (
                sum(
                    weight * compute_tfidf(words).get(word, 0)
                    for word, weight in compute_tfidf(template).items()
                ),
                n,
            )
            for n, template in enumerate(template_words)
        )
        return (
            (f"L{template_index}", pytest.approx(cosine))
            if cosine >= 0.7
            else (None, None)
        )

    templates = [
        LicenseTemplate(f"L{i}", " ".join(words))
        for i, words in enumerate(template_words)
    ]
    files = [(i, None, " ".join(words)) for i, words in enumerate(texts)]
    actual = collect_by_doc_id(
        scan_licenses(frame(spark, files, FILES_SCHEMA), templates), "license", "cosine"
    )
    assert actual == dict(enumerate(map(find_best_match, texts)))
    assert (None, None) in actual.values()
