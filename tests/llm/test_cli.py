"""End-to-end tests for the corpus CLI. All texts and pages are synthetic."""

import gzip
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from salecast.llm import packing, warc
from salecast.llm.cli import main
from salecast.llm.fingerprints import fingerprint_documents
from salecast.llm.licenses import scan_licenses
from tests.llm.corpus import collect_by_id, make_documents, random_text


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes a DataFrame to Parquet, runs a command on it and reads the output."""

    def run_command(command, df, *options):
        df.write.parquet(str(tmp_path / "in"))
        assert (
            main([command, str(tmp_path / "in"), str(tmp_path / "out"), *options]) == 0
        )
        return spark.read.parquet(str(tmp_path / "out"))

    return run_command


def test_pack_preserves_token_ids_of_every_document(spark, run):
    texts = [random_text(1 + seed % 5, seed) for seed in range(30)]
    path = packing.resolve_tokenizer_path("word_bpe_49k.json")
    actual = {}
    for row in run(
        "pack",
        make_documents(spark, texts),
        "--tokenizer",
        path,
        "--end-id",
        "1",
        "--tokens",
        "64",
    ).collect():
        token_ids = np.frombuffer(row.ids, "<u4")
        assert len(token_ids) <= 64
        actual |= {
            doc_id: part.tolist()
            for doc_id, part in zip(row.doc_ids, np.split(token_ids, row.offsets[1:]))
        }
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert actual == {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in enumerate(encodings)
    }


def test_mix_respects_weights_and_budget(spark, run):
    rows = [
        (doc_id, "two words", None, ["web", "a=b", "unnamed", None][doc_id % 4])
        for doc_id in range(40)
    ]
    mixed = run(
        "mix",
        make_documents(spark, rows),
        "--weight",
        "web=3",
        "--weight",
        "a=b=1",
        "--budget",
        "0.5",
    )
    assert Counter(row.source for row in mixed.collect()) == {"web": 15, "a=b": 5}


def test_dedup_removes_near_duplicates(spark, run):
    assert sorted(
        collect_by_id(
            run(
                "dedup",
                make_documents(
                    spark,
                    [
                        random_text(50, 1),
                        f"{random_text(50, 1)} end",
                        random_text(50, 2),
                    ],
                ),
            )
        )
    ) == [0, 2]


def test_languages_drops_documents_with_no_detected_language(spark, run):
    rows = [
        (
            seed,
            random_text(30, seed, ["abcdef", "uvwxyz"][seed % 2]),
            ["aa", "bb"][seed % 2],
        )
        for seed in range(24)
    ]
    assert sorted(
        collect_by_id(run("languages", make_documents(spark, [*rows, (24, "12 34")])))
    ) == list(range(24))


def test_score_excludes_held_out_rows_from_training(spark, run):
    actual = collect_by_id(
        run(
            "score",
            make_documents(spark, ["one two", "three"]),
            "--held-out",
            "doc_id = 1",
        )
    )
    assert (actual[1].held_out, actual[1].n_known, actual[1].train_tokens) == (
        True,
        1,
        3,
    )


def test_vector_classes_respects_cosine_threshold(spark, run):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.3], 1), (2, [0.0, 1.0], 1)]
    embeddings = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    actual = collect_by_id(
        run("vector-classes", embeddings, "--min-cosine", "0.95"), "vec_id"
    )
    assert [actual[vec_id].component_id for vec_id in range(3)] == [0, 0, 2]


def test_extract_trains_on_labelled_pages(spark, run, tmp_path):
    template = '<body><nav><a href="/">Home</a></nav><article><p>{}</p></article><footer>Contact</footer></body>'
    rows = [
        (seed, None, template.format(random_text(40, seed)), random_text(40, seed))
        for seed in range(60)
    ]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    )
    pages.filter("page_id > 0").write.parquet(str(tmp_path / "labelled"))
    actual = run(
        "extract",
        pages.filter("page_id = 0").drop("text"),
        "--labelled",
        str(tmp_path / "labelled"),
    )
    assert [row.text for row in actual.collect()] == [random_text(40, 0)]


@pytest.mark.parametrize(
    ("command", "operator"),
    [("licenses", scan_licenses), ("fingerprint", fingerprint_documents)],
)
def test_report_command_matches_operator_output(spark, run, command, operator):
    documents = make_documents(
        spark, [f"{random_text(30, 1)}\nAll rights reserved.", None]
    )
    assert collect_by_id(run(command, documents)) == collect_by_id(operator(documents))


def test_corrupt_archive_fails_command_but_preserves_valid_records(
    spark, tmp_path, capsys
):
    # The second record is intentionally truncated.
    record = (
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    )
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(record + record[:-7]))
    assert (
        main(["archives", str(tmp_path / "crawl.warc.gz"), str(tmp_path / "out")]) == 1
    )
    assert "Damaged archives: 1" in capsys.readouterr().err
    records = warc.read_records(warc.read_index(spark, str(tmp_path / "out")))
    assert [row.payload for row in records.collect()] == [b"hello"]


def test_rejects_missing_input_and_existing_output(spark, tmp_path, capsys):
    assert main(["dedup", str(tmp_path / "missing"), str(tmp_path / "out")]) == 1
    assert "does not exist" in capsys.readouterr().err
    assert main(["dedup", str(tmp_path), str(tmp_path)]) == 1
    assert "exists already" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())
