"""Identify the language of each document with a subword classifier and reject low-confidence predictions."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    struct,
    substr,
    transform,
    xxhash64,
)

from salecast.llm.arrays import slice_batches, text_slices
from salecast.llm.joins import skew_aware_join
from salecast.llm.subword_classifier import SgdSettings, SubwordClassifier
from salecast.runtime import materialize

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.55
LETTER_PATTERN = r"\p{L}"
PASSAGE_CHARS = (12, 32, 96, 288)
CALIBRATION_INTERVAL = 6
MAX_PASSAGE_SETS = 16


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier over ``languages`` that rejects texts scoring below ``min_confidence``."""

    languages: tuple[str, ...]
    classifier: SubwordClassifier
    min_confidence: float

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return ``(doc_id, lang_pred, score, rejected)`` for each row, based only on its full ``text``.

        The score is the calibrated probability of the predicted language, with ties broken alphabetically. Text that
        is null or has no letters is labelled ``und`` with score 0 and rejected. If the model has no languages, all
        other texts are also ``und`` but are not rejected. Rows are processed independently, so null and duplicate ids
        pass through. Other columns are ignored.
        """
        predict = self._judge(documents.sparkSession)

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], **predict(batch["text"])}
                )

        texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
        return texts.mapInArrow(
            predict_batches,
            "doc_id long, lang_pred string, score double, rejected boolean",
        )

    def drop_rejected(self, documents: DataFrame) -> DataFrame:
        """Filter out the rows that :meth:`identify` rejects, preserving all columns."""
        predict = self._judge(documents.sparkSession)

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch["row"].field("text").cast(pa.string())
                for rows in text_slices(texts):
                    yield batch[rows].filter(
                        pa.array(~predict(texts[rows])["rejected"])
                    )

        wrapped = documents.select(struct("*").alias("row"))
        return wrapped.mapInArrow(filter_batches, wrapped.schema).select("row.*")

    def _judge(
        self, spark: SparkSession
    ) -> Callable[[pa.Array], dict[str, np.ndarray]]:
        """Broadcast the classifier and return an executor-side function that maps texts to prediction columns."""
        names = np.array([*self.languages, UNDETERMINED])
        min_confidence = self.min_confidence
        # Safe to broadcast: the embedding table has a fixed size regardless of the corpus.
        parameters = spark.sparkContext.broadcast(vars(self.classifier))

        def predict(texts: pa.Array) -> dict[str, np.ndarray]:
            probabilities = SubwordClassifier(**parameters.value).probabilities(texts)
            has_letter = (
                pc.match_substring_regex(texts, LETTER_PATTERN)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            can_classify = has_letter & (len(names) > 1)
            languages = names[np.where(can_classify, probabilities.argmax(axis=1), -1)]
            scores = can_classify * probabilities.max(axis=1)
            rejected = ~has_letter | (can_classify & (scores < min_confidence))
            return {"lang_pred": languages, "score": scores, "rejected": rejected}

        return predict


def fit_language_identifier(
    documents: DataFrame,
    max_documents: int = 6000,
    min_confidence: float = MIN_CONFIDENCE,
    settings: SgdSettings = SgdSettings(),
) -> LanguageIdentifier:
    """Train a language identifier on a sample of at most ``max_documents`` ``(doc_id, text, lang)`` rows.

    The sample is balanced across languages as far as the data allows. Examples are passages of several lengths taken
    at random offsets, so training and calibration also cover short texts. Every sixth document of each language is
    held out for score calibration. Rows with a null language or no letters are skipped.
    """
    passages = _sample_passages(documents, max_documents).toArrow()
    passages = passages.sort_by(
        [(name, "ascending") for name in ("draw", "cut", "lang")]
    )
    languages, labels = np.unique(passages["lang"].to_numpy(), return_inverse=True)
    texts = passages["passage"].combine_chunks()
    doc_hashes = passages["draw"].to_numpy()
    held_out = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        doc_ranks = np.unique(doc_hashes[labels == label], return_inverse=True)[1] + 1
        held_out[labels == label] = doc_ranks % CALIBRATION_INTERVAL == 0
    classifier = SubwordClassifier.fit(
        texts.filter(~held_out), labels[~held_out], max(1, len(languages)), settings
    )
    classifier = classifier.calibrated(texts.filter(held_out), labels[held_out])
    return LanguageIdentifier(tuple(languages), classifier, min_confidence)


def _sample_passages(documents: DataFrame, max_documents: int) -> DataFrame:
    """Sample ``(lang, draw, cut, passage)`` rows: at most one passage per length from each of ``max_documents``.

    If there are fewer documents, each contributes more passages. ``draw`` is the document hash used for sampling.
    """
    labelled = documents.filter(
        col("lang").isNotNull() & col("text").rlike(LETTER_PATTERN)
    )
    doc_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 1)
    labelled = labelled.select(
        col("lang").cast("string"), "text", doc_hash.alias("draw")
    )
    counts = materialize(labelled.groupBy("lang").count())
    # A uniform hash times the language's document count is roughly proportional to the rank within that language.
    rank = col("draw").cast("double") * col("count")
    ranked = skew_aware_join(labelled.drop("text"), counts, ["lang"], "draw").orderBy(
        rank, "lang"
    )
    sample = materialize(ranked.select("lang", "draw").limit(max_documents))

    n_passages = len(PASSAGE_CHARS) * min(
        MAX_PASSAGE_SETS, max_documents // max(1, sample.count())
    )

    def extract(index: Column) -> Column:
        length = get(lit(list(PASSAGE_CHARS)), index % len(PASSAGE_CHARS))
        start = pmod(
            xxhash64("draw", index), greatest(F.length("text") - length + 1, lit(1))
        )
        return substr("text", start + 1, length)

    passages = posexplode(
        transform(sequence(lit(0), lit(n_passages - 1)), extract)
    ).alias("cut", "passage")
    return (
        labelled.join(broadcast(sample), ["lang", "draw"], "left_semi")
        .select("lang", "draw", passages)
        .distinct()
    )
