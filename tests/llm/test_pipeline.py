"""Tests for the corpus pipeline, checking each stage's output against its input."""

from collections import Counter

import corpus_pipeline
from salecast.runtime import materialize
from tests.llm.corpus import make_documents, random_text


def test_each_stage_processes_previous_stage_output(spark):
    # Use two synthetic languages and one source that is heavily overrepresented relative to its weight.
    alphabets = {"aa": "abcdefg", "bb": "tuvwxyz"}
    sources = ["large"] * 4 + ["small", None]
    languages = ["aa"] * 30 + ["bb"] * 30
    rows = [
        (i, random_text(40, i, alphabets[lang]), lang, sources[i % 6])
        for i, lang in enumerate(languages)
    ]
    clean_rows = [
        *rows,
        (60, random_text(5000, 60, "abcdefg"), None, "large"),
        (None, random_text(40, 61, "abcdefg"), "aa", "small"),
    ]
    duplicate_rows = [
        rows[0],
        (70, rows[1][1].upper(), "aa", "small"),
        (71, f"{rows[2][1]} bag", "aa", None),
    ]
    rejected_rows = [
        (80, None),
        (81, ""),
        (82, "12 34"),
        (83, random_text(40, 1, "αβγδεζ")),
    ]
    outputs = [make_documents(spark, clean_rows + duplicate_rows + rejected_rows)]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "unused")))
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[1:-1])

    filtered, deduped, mixed = (
        Counter(row.doc_id for row in output.collect()) for output in outputs[1:-1]
    )
    assert filtered == Counter(row[0] for row in clean_rows + duplicate_rows)
    assert deduped == Counter(row[0] for row in clean_rows)
    assert {mixed[row[0]] for row in clean_rows if row[3] != "large"} == {3}
    assert {mixed[row[0]] for row in clean_rows if row[3] == "large"} == {0, 1}
    assert (
        Counter(row.doc_id for row in outputs[-1].filter("piece = 0").collect())
        == mixed
    )


def test_empty_corpus(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()
