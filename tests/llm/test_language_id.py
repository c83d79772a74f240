"""Tests for language identification: held-out accuracy, calibration and rejection, using synthetic languages."""

import zlib

import pytest

from salecast.llm.language_id import _sample_passages, fit_language_identifier
from salecast.llm.queries import document_languages, read_corpus
from tests.llm.corpus import collect_by_id, make_documents, random_text

ALPHABETS = {"aa": "aaaeeiioklmnnst", "bb": "aeiioouuklmrrst", "cc": "абвгдежзик"}


def make_samples(n_per_language, n_words, first_seed):
    languages = [lang for lang in ALPHABETS for _ in range(n_per_language)]
    return [
        (seed, random_text(n_words, seed, ALPHABETS[lang]), lang)
        for seed, lang in enumerate(languages, first_seed)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [(-1, None, "xx"), (-2, "123 ...", "xx"), (-3, "no label", None)]
    return fit_language_identifier(
        make_documents(spark, make_samples(60, 200, 0) + invalid_rows)
    )


def test_held_out_texts_are_identified_and_accepted(spark, identifier):
    rows = make_samples(100, 30, 1000)
    result = collect_by_id(
        identifier.identify(
            make_documents(spark, [(doc_id, text, "cc") for doc_id, text, _ in rows])
        )
    )
    assert identifier.languages == ("aa", "bb", "cc")
    assert all(
        result[doc_id].lang_pred == lang and not result[doc_id].rejected
        for doc_id, _, lang in rows
    )


def test_scores_are_calibrated_on_very_short_texts(spark, identifier):
    rows = make_samples(700, 1, 2000)
    result = (
        identifier.identify(make_documents(spark, rows))
        .toPandas()
        .sort_values("doc_id")
    )
    result["right"] = result["lang_pred"] == [lang for _, _, lang in rows]
    assert result["score"].mean() == pytest.approx(result["right"].mean(), abs=0.04)
    assert (
        result["right"][result["rejected"]].mean()
        < 0.8
        < result["right"][~result["rejected"]].mean()
    )


def test_handles_edge_case_texts_and_unknown_script(spark, identifier):
    mostly_bb_text = f"{random_text(3000, 1, ALPHABETS['aa'])} {random_text(200_000, 2, ALPHABETS['bb'])}"
    texts = [None, "", "12 -- ½ 😀", random_text(80, 3, "αβγδεζηθικ"), mostly_bb_text]
    texts.append(random_text(20, 4, ALPHABETS["cc"]).upper())
    result = collect_by_id(identifier.identify(make_documents(spark, texts)))
    assert [result[doc_id][1:] for doc_id in range(3)] == [("und", 0, True)] * 3
    assert result[3].rejected and result[3].lang_pred in ALPHABETS
    assert [
        (result[doc_id].lang_pred, result[doc_id].rejected) for doc_id in (4, 5)
    ] == [("bb", False), ("cc", False)]


def test_drop_rejected_preserves_accepted_rows(spark, identifier):
    text = random_text(30, 1, ALPHABETS["aa"])
    df = make_documents(spark, [(1, text), (1, text), (None, text), (2, None)])
    assert identifier.drop_rejected(df).collect() == df.collect()[:3]


def test_sample_is_bounded_and_stratified_by_language(spark):
    rows = [
        (doc_id, random_text(80, doc_id), "rare" if doc_id < 20 else "common")
        for doc_id in range(1500)
    ]
    sample = _sample_passages(
        make_documents(spark, rows + rows[-1:] * 300), 40
    ).toPandas()
    assert len(sample) <= 160
    assert sample.groupby("lang")["draw"].nunique().min() >= 12


def test_empty_training_set_predicts_undetermined_language(spark):
    identifier = fit_language_identifier(make_documents(spark, []))
    assert identifier.identify(make_documents(spark, [])).isEmpty()
    result_df = identifier.identify(make_documents(spark, ["some text", "12 34"]))
    assert sorted(result_df.collect()) == [(0, "und", 0, False), (1, "und", 0, True)]


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    df = make_documents(
        spark, [random_text(30, 1), None, random_text(30, 2, ALPHABETS["cc"]), "12 34"]
    )
    assert sorted(collect_by_id(fit_language_identifier(df).drop_rejected(df))) == [
        0,
        2,
    ]


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    expected = collect_by_id(read_corpus(spark, medium_dir))
    result = collect_by_id(document_languages(spark, medium_dir))
    held_out = [
        doc_id for doc_id in expected if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert sorted(doc_id for doc_id, row in result.items() if row.held_out) == sorted(
        held_out
    )
    assert sum(
        result[doc_id].lang_pred == expected[doc_id].lang for doc_id in held_out
    ) >= 0.99 * len(held_out)
    assert sum(row.rejected for row in result.values()) <= 0.005 * len(expected)
