"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word
gets the mean score of its known character n-grams, using the highest order that has any. The
predicted language is the one with the highest total score over all words in the text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagework.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    concat_ranges,
    iter_text_slices,
    iter_partial_counts,
    find_true_runs,
)
from passagework.llm.corpus import sanitize_text
from passagework.operators.relational import broadcast_if_small
from passagework.sources.workspace import materialize_as_parquet

UNDETERMINED = "und"
# The model's `order` value for whole words; any other value is an n-gram length.
WORD_FEATURE_ORDER = 0
# A feature unseen in a language scores this far below the lowest log frequency of its order.
UNSEEN_PENALTY = 2.0
MAX_MODEL_BYTES = 256 << 20
MARK, LETTER = 1, 2
COUNT_KEYS = ["lang", "order", "feature"]
COUNT_SCHEMA = "lang string, order int, feature string, count bigint"


def train_language_model(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    max_ngram: int = 4,
    min_frequency: float = 2e-6,
) -> DataFrame:
    """Train a word and n-gram model on labelled texts: `lang`, `order`, `feature`, `score`.

    A feature is kept if its relative frequency within its language and order is at least
    `min_frequency`. This caps the model at `1 / min_frequency` rows per language and order,
    regardless of corpus size. Rarer words still contribute to the n-gram counts and are scored by
    backoff. Rows with no label or no words are ignored, and duplicate rows are each counted.
    """
    labelled = docs.select(
        F.col(lang_col).cast("string"), sanitize_text(text_col)
    ).dropna()
    word_counts = materialize_as_parquet(
        _sum_feature_counts(
            labelled.toDF("lang", "text").mapInArrow(_count_words, COUNT_SCHEMA)
        )
    )
    ngram_counts = word_counts.mapInArrow(
        partial(_count_ngrams, max_ngram=max_ngram), COUNT_SCHEMA
    )
    counts = word_counts.union(
        materialize_as_parquet(_sum_feature_counts(ngram_counts))
    )
    totals = materialize_as_parquet(
        counts.groupBy("lang", "order").agg(F.sum("count").alias("total"))
    )
    frequency = F.col("count") / F.col("total")
    counts_with_totals = counts.join(
        broadcast_if_small(totals, F.octet_length("lang") + 64), ["lang", "order"]
    )
    frequent_features = counts_with_totals.where(frequency >= min_frequency)
    return frequent_features.select(*COUNT_KEYS, F.log(frequency).alias("score"))


def identify_languages(
    docs: DataFrame, model: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and its confidence `score` to each row, based only on the row's full text.

    The score, from 0 to 1, is the mean per-word probability of the predicted language, so a text
    that is half in another language scores about 0.5. Null texts and texts with no letters get
    `und` with score 0, as do all texts if the model is empty. Ties go to the language that sorts
    first. Rows are classified independently, including duplicates. Other columns pass through, and
    an existing `lang_pred` or `score` is overwritten. Empty input gives empty output.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
        tuple(LanguageProfiles.of(materialize_as_parquet(model)))
    )

    @F.arrow_udf("lang_pred string, score double")
    def predict_language_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        profiles = LanguageProfiles(*broadcast_profiles.value)
        for texts in batches:
            for row_slice in iter_text_slices(texts):
                yield profiles.identify(texts[row_slice])

    # Mark the UDF nondeterministic so a downstream filter does not make Spark evaluate it twice.
    prediction = predict_language_udf.asNondeterministic()(
        sanitize_text(text_col)
    ).alias("guess")
    with_prediction = docs.select(F.struct("*").alias("row"), prediction)
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("lang_pred", "score")
    ]
    return with_prediction.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), "guess.*"
    )


class LanguageProfiles(NamedTuple):
    """An in-memory model holding the features of each order and their per-language scores."""

    languages: list[str]
    features: dict[int, pa.Array]
    scores: dict[int, np.ndarray]

    @classmethod
    def of(cls, model: DataFrame) -> LanguageProfiles:
        """Load a stored model, unless it is too large to broadcast."""
        n_cells = F.count_distinct("order", "feature") * F.count_distinct("lang")
        size_bytes = (
            model.agg(4 * n_cells + F.sum(F.octet_length("feature") + 32)).first()[0]
            or 0
        )
        if size_bytes > MAX_MODEL_BYTES:
            raise ValueError(
                f"the model takes {size_bytes} bytes; train it with a higher min_frequency"
            )
        table = model.toArrow()
        languages = table["lang"].unique().sort()
        features, scores = {}, {}
        for order in table["order"].unique().to_pylist():
            rows = table.filter(pc.field("order") == order)
            encoded = rows["feature"].combine_chunks().dictionary_encode()
            seen_scores = rows["score"].to_numpy()
            unseen_score = pc.min(rows["score"]).as_py() - UNSEEN_PENALTY
            features[order] = encoded.dictionary
            scores[order] = np.full(
                (len(encoded.dictionary), len(languages)), unseen_score, np.float32
            )
            scores[order][
                encoded.indices, pc.index_in(rows["lang"], languages)
            ] = seen_scores
        return cls(languages.to_pylist(), features, scores)

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language and confidence score for each text."""
        best_lang = np.full(len(texts), len(self.languages))
        confidence = np.zeros(len(texts))
        vocabulary, word_ids, text_ids = _extract_words(texts)
        if self.languages and len(word_ids):
            scores = self._word_scores(vocabulary)
            word_counts = np.bincount(text_ids, minlength=len(texts))
            score_sums = [
                np.bincount(text_ids, column[word_ids], len(texts))
                for column in scores.T
            ]
            best_lang[word_counts > 0] = np.argmax(score_sums, axis=0)[word_counts > 0]
            probs = np.exp(scores - scores.max(axis=1, keepdims=True))
            probs /= probs.sum(axis=1, keepdims=True)
            prob_sums = np.bincount(
                text_ids, probs[word_ids, best_lang[text_ids]], len(texts)
            )
            confidence = prob_sums / np.maximum(word_counts, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_lang)
        return pa.StructArray.from_arrays(
            [labels, pa.array(confidence)], ["lang_pred", "score"]
        )

    def _word_scores(self, words: pa.Array) -> np.ndarray:
        """Return per-language scores for each word, all equal if it has no known features."""
        scores = np.zeros((len(words), len(self.languages)), np.float32, order="F")
        unscored = np.arange(len(words))
        for order in sorted(
            self.features, key=lambda order: (order != WORD_FEATURE_ORDER, -order)
        ):
            features, word_ids = _extract_features(words.take(unscored), order)
            feature_ids = (
                pc.index_in(features, self.features[order]).fill_null(-1).to_numpy()
            )
            feature_ids, word_ids = (
                feature_ids[feature_ids >= 0],
                word_ids[feature_ids >= 0],
            )
            match_counts = np.bincount(word_ids, minlength=len(unscored))
            for word_scores, feature_scores in zip(scores.T, self.scores[order].T):
                score_sums = np.bincount(
                    word_ids, feature_scores[feature_ids], len(unscored)
                )
                word_scores[unscored] = score_sums / np.maximum(match_counts, 1)
            if not (unscored := unscored[match_counts == 0]).size:
                break
        return scores


def _sum_feature_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(COUNT_KEYS).agg(F.sum("count").alias("count"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_count_tables() -> Iterator[pa.Table]:
        for lang, rows in _split_by_language(batches, "text"):
            vocabulary, word_ids, _ = _extract_words(rows["text"])
            yield _build_counts_table(
                lang, WORD_FEATURE_ORDER, vocabulary, np.bincount(word_ids)
            )

    for table in iter_partial_counts(iter_count_tables(), COUNT_KEYS):
        yield from table.to_batches()


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], max_ngram: int
) -> Iterator[pa.RecordBatch]:
    def iter_count_tables() -> Iterator[pa.Table]:
        for lang, rows in _split_by_language(batches, "feature"):
            for order in range(1, max_ngram + 1):
                ngrams, word_ids = _extract_features(rows["feature"], order)
                encoded = ngrams.dictionary_encode()
                counts = np.bincount(
                    encoded.indices.to_numpy(), rows["count"].to_numpy()[word_ids]
                )
                yield _build_counts_table(
                    lang, order, encoded.dictionary, counts.astype(np.int64)
                )

    for table in iter_partial_counts(iter_count_tables(), COUNT_KEYS):
        yield from table.to_batches()


def _split_by_language(
    batches: Iterator[pa.RecordBatch], text_col: str
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            for row_slice in iter_text_slices(lang_batch[text_col]):
                yield lang, lang_batch[row_slice]


def _build_counts_table(
    lang: pa.Scalar, order: int, features: pa.Array, counts: np.ndarray
) -> pa.Table:
    columns = (
        pa.repeat(lang, len(counts)),
        np.full(len(counts), order, np.int32),
        features,
        counts,
    )
    return pa.table(list(columns), [*COUNT_KEYS, "count"])


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts, returning the lowercase vocabulary and each token's word and text index.

    A word is a run of letters and combining marks with at least one letter.
    """
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    byte_classes = _classify_bytes(data)
    starts, ends = find_true_runs(byte_classes > 0, offsets)
    if (byte_classes == MARK).any():
        has_letter = np.maximum.reduceat(byte_classes, starts) == LETTER
        starts = starts[has_letter]
        ends = ends[has_letter]
    words_and_gaps = to_binary_array(
        data, np.append(np.stack([starts, ends], axis=1), len(data))
    )
    encoded = words_and_gaps.take(2 * np.arange(len(starts))).dictionary_encode()
    text_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    return encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), text_ids


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte of lowercase UTF-8 with its character's class: LETTER, MARK or 0 (other)."""
    byte_classes = ((data >= ord("a")) & (data <= ord("z"))) * np.uint8(LETTER)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    categories = (
        unicodedata.category(chr(code_point))[0] for code_point in unique_code_points
    )
    class_lookup = np.fromiter(
        ({"L": LETTER, "M": MARK}.get(category, 0) for category in categories), np.uint8
    )
    byte_classes[non_ascii] = class_lookup[inverse][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return byte_classes


def _extract_features(words: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return the features of one order and each one's word index. Spaces mark word boundaries."""
    if order == WORD_FEATURE_ORDER:
        return words, np.arange(len(words))
    if order > 1:
        words = pc.binary_join_element_wise(" ", words, " ", "")
    data, offsets = get_bytes_and_offsets(words)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    offsets = np.searchsorted(char_offsets, offsets)
    ngram_counts = np.maximum(np.diff(offsets) - order + 1, 0)
    start_chars = concat_ranges(offsets[:-1], ngram_counts)
    starts = char_offsets[start_chars]
    lengths = char_offsets[start_chars + order] - char_offsets[start_chars]
    ngrams = to_binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
    return ngrams.cast(pa.string()), np.repeat(np.arange(len(words)), ngram_counts)
