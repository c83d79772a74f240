"""Tests for license scanning, using injected notices and a brute-force check of every window against every notice."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from salecast.llm.arrays import KeyIndex
from salecast.llm.license_notices import NOTICES
from salecast.llm.licenses import BAND_ROWS, LicenseScanner, scan_licenses
from salecast.llm.queries import license_scan, read_corpus
from tests.llm.corpus import collect_by_id, make_documents, random_text, words

SCANNER = LicenseScanner(NOTICES, 0.8, 1e-6)
NOTICE_TEXTS = [
    (name, wording) for name, wordings in NOTICES.items() for wording in wordings
]


def scan(texts, scanner=SCANNER):
    return scanner.matches(pa.array(texts, pa.string())).to_pylist()


@pytest.mark.parametrize(
    ("name", "wording"), NOTICE_TEXTS, ids=[name for name, _ in NOTICE_TEXTS]
)
def test_each_notice_matches_once_at_any_offset(name, wording):
    texts = [
        f"é {random_text(offset, 1)} {wording} {random_text(offset % 7, 2)}"
        for offset in range(0, 140, 3)
    ]
    for text, (match,) in zip(texts, scan(texts)):
        assert (match["license"], match["containment"]) == (name, 1)
        assert text[match["start"] : match["end"]] == wording.rstrip(".")


def test_lsh_scan_matches_brute_force(monkeypatch):
    rng, texts = random.Random(1), []
    for _, wording in NOTICE_TEXTS * 8:
        mutated_words = [
            word if rng.random() > 0.06 else "changed" for word in wording.split()
        ]
        texts.append(
            " ".join(
                [
                    *words(rng.randint(0, 300), 1),
                    *mutated_words,
                    *words(rng.randint(0, 300), 2),
                ]
            )
        )
    lsh_matches = scan(texts)
    monkeypatch.setattr(
        KeyIndex, "meets", lambda index, keys: np.ones((len(keys), index.n_rows), bool)
    )
    assert lsh_matches == scan(texts)
    assert 0.5 < np.mean([bool(matches) for matches in lsh_matches]) < 1


def test_each_index_has_enough_bands_for_target_miss_probability():
    assert all(
        (1 - index.least_similarity**BAND_ROWS) ** index.bands <= 1e-6
        for index in SCANNER.indexes
    )


def test_containment_is_exact_at_threshold():
    notice = words(52, 1)
    result = scan(
        [" ".join(notice[:42]), " ".join(notice[:41])],
        LicenseScanner({"X": [" ".join(notice)]}, 0.8, 1e-6),
    )
    assert [[match["containment"] for match in matches] for matches in result] == [
        [0.8],
        [],
    ]


def test_rejects_notice_shorter_than_one_shingle():
    with pytest.raises(ValueError, match="fewer than 3 words"):
        LicenseScanner({"X": ["two words"]}, 0.8, 1e-6)


def test_handles_edge_case_rows_code_comments_and_multiple_licenses(spark):
    commented_notice = " * " + re.sub(
        r"((?:\S+ ){7})", r"\1\n * ", NOTICES["MIT"][-1].upper()
    ).replace('"', "”")
    rows = [
        (0, None),
        (1, ""),
        (2, "all rights"),
        (None, f"All\xa0rights reserved.\n{commented_notice}"),
    ]
    rows += [
        (4, f"{random_text(300_000, 1)} CC BY-NC 4.0"),
        (5, "the MIT campus license plate"),
        (1, ""),
    ]
    assert [
        row[:4] for row in scan_licenses(make_documents(spark, rows)).collect()
    ] == [
        (0, None, [], 0),
        (1, None, [], 0),
        (2, None, [], 0),
        (None, "MIT", ["LicenseRef-All-Rights-Reserved", "MIT"], 2),
        (4, "CC-BY-NC-4.0", ["CC-BY-NC-4.0"], 1),
        (5, None, [], 0),
        (1, None, [], 0),
    ]
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_detects_license_statements_in_sample_corpus(spark, medium_dir):
    statements = {
        "Apache-2.0": "apache license version 2 0",
        "CC-BY-NC-4.0": "cc by nc 4 0",
        "GPL-3.0": "gnu general public license version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    corpus = read_corpus(spark, medium_dir).collect()
    normalized = {
        row.doc_id: re.sub(r"\W+", " ", f" {row.text.lower()} ") for row in corpus
    }
    expected = {
        doc_id: [name for name, phrase in statements.items() if f" {phrase} " in text]
        for doc_id, text in normalized.items()
    }
    assert {
        doc_id: row.licenses
        for doc_id, row in collect_by_id(license_scan(spark, medium_dir)).items()
    } == expected
    assert any(expected.values())
