"""Document-level and span-level language identification.

A word's script restricts the candidates to the languages that use it, and a naive Bayes model over
character n-grams scores each candidate. Viterbi decoding then finds the best label sequence for the
text, penalizing each language switch so that a single ambiguous word does not start a new span.

An additional background label scores well on words whose n-grams are rare in every language. It
captures gibberish and languages the model was not trained on.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.llm.arrays import (
    lengths_to_offsets,
    flatten_binary_array,
    mark_run_starts,
    to_struct_array,
    to_struct_list_array,
    rolling_hashes,
)
from fieldlake.llm.frames import carried, map_text, valid_utf8_text
from fieldlake.llm.scripts import SCRIPTS, ScriptWords
from fieldlake.llm.words import split_text_batches
from fieldlake.llm.workers import prepare_workers

UNDETERMINED = "und"

_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_SIZE = 4
_SMOOTHING = 0.1
_EXCLUDED_SCORE = -1e4
_BACKGROUND_PRIOR = 0.01
# Background threshold, as a fraction of the gap in rarity between training and random n-grams.
_RARITY_TOLERANCE = 0.15
_SCORING_BLOCK_BYTES = 16 << 20
_PREDICTION_TYPE = (
    "struct<lang_pred: string, score: double, "
    "spans: array<struct<start: bigint, end: bigint, lang: string>>>"
)


class LanguageModel(NamedTuple):
    """Per-language log priors, hashed n-gram log likelihoods and script usage.

    The last label in ``prior`` and ``gram_scores`` is the background, whose scores are relative to
    the best-scoring language.
    """

    languages: list[str]
    prior: np.ndarray
    gram_scores: np.ndarray
    uses_script: np.ndarray

    def word_scores(self, words: ScriptWords) -> np.ndarray:
        """Score each word under each label. Words in a script no language uses are background."""
        encoded = words.words.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        script_ids = np.empty(len(encoded.dictionary), np.intp)
        script_ids[word_ids] = words.script
        offsets, features = _extract_ngram_features(encoded.dictionary)
        scores = sum(
            np.add.reduceat(self.gram_scores.take(f, 0), offsets[:-1]) for f in features
        )
        # The n-grams overlap, so rescale to avoid counting each letter several times.
        scores /= _MAX_NGRAM_SIZE
        is_candidate = self.uses_script[script_ids]
        best_scores = np.where(is_candidate, scores[:, :-1], -np.inf).max(
            1, keepdims=True
        )
        scores[:, :-1] = np.where(
            is_candidate, scores[:, :-1] - best_scores, _EXCLUDED_SCORE
        )
        return scores.take(word_ids, 0)


def train_language_model(
    train_df: DataFrame, min_script_share: float = 0.02, max_languages: int = 256
) -> LanguageModel:
    """Train a model from the n-gram and script counts of each full ``text``, grouped by ``lang``.

    A language uses a script if at least ``min_script_share`` of its words are in it. Rows with a
    null label or no letters contribute no counts, duplicate rows count each time, and other columns
    are ignored. An empty input or a missing ``lang`` column gives a model with no languages.

    The model takes 1 MB per language on every worker, and about 10 MB per language to build. More
    than ``max_languages`` labels raise ``ValueError``, since that usually means the wrong column.
    """

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(_NUM_FEATURES + len(SCRIPTS))
        )
        for block in split_text_batches(batches):
            for lang in block["lang"].unique().to_pylist():
                totals[lang] += _count_features(
                    block["text"].filter(pc.equal(block["lang"], lang))
                )
        for lang, total in totals.items():
            indices = np.flatnonzero(total)
            labels = pa.repeat(lang, len(indices))
            yield pa.record_batch(
                {"lang": labels, "feature": indices, "uses": total[indices]}
            )

    if "lang" not in train_df.columns:
        train_df = train_df.withColumn("lang", F.lit(None))
    train_df = train_df.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), valid_utf8_text()
    )
    if train_df.select("lang").distinct().count() > max_languages:
        raise ValueError(
            f"There are more than {max_languages} labels. Raise max_languages."
        )
    prepare_workers(train_df.sparkSession)
    counts_df = train_df.mapInArrow(
        count_partition_features, "lang string, feature bigint, uses double"
    )
    table = (
        counts_df.groupBy("lang", "feature").agg(F.sum("uses").alias("uses")).toArrow()
    )

    languages = sorted(table["lang"].unique().to_pylist())
    counts = np.zeros((_NUM_FEATURES + len(SCRIPTS), len(languages)), np.float32)
    lang_indices = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[table["feature"].to_numpy(), lang_indices] = table["uses"].to_numpy()
    ngram_counts = counts[:_NUM_FEATURES]
    script_counts = counts[_NUM_FEATURES:]
    # Smooth towards the pooled counts so that unseen n-grams favour no language.
    pooled = ngram_counts.sum(1, keepdims=True) + 1
    ngram_freqs = ngram_counts / ngram_counts.sum(0, np.float64)
    gram_scores = np.log(
        (1 - _SMOOTHING) * ngram_freqs / (pooled / pooled.sum()) + _SMOOTHING
    )
    gram_scores = np.column_stack([gram_scores, _compute_excess_rarity(ngram_counts)])
    return LanguageModel(
        languages,
        np.log(
            np.append(script_counts.sum(0) / script_counts.sum(), _BACKGROUND_PRIOR)
        ),
        np.pad(gram_scores.astype(np.float32), [(0, 1), (0, 0)]),
        script_counts >= np.maximum(min_script_share * script_counts.sum(0), 1),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 8.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, based only on each row's full ``text``.

    ``spans`` lists ``start, end, lang`` with character offsets. ``lang_pred`` is the language whose
    spans cover the most letters, with ties broken alphabetically, and ``score`` is the fraction of
    letters they cover. Spans that match no language are ``und`` and do not add to the score. A text
    with only ``und`` spans gets the most likely language, with score 0.

    A text that is null or has no letters is ``und`` with score 0 and no spans, as is every text if
    the model has no languages. Each text is decoded in full in one task, regardless of length.
    Empty input gives empty output. Other columns pass through unless they share an output's name.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    prediction = map_text(
        lambda texts: _predict(texts, broadcast_model.value, switch_penalty),
        _PREDICTION_TYPE,
        _SCORING_BLOCK_BYTES // max(len(model.languages), 4),
    )
    row = carried(documents, "lang_pred", "score", "spans")
    return documents.select(row, prediction.alias("found")).select("row.*", "found.*")


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    fill_labels: bool = False,
) -> DataFrame:
    """Keep rows in which one known language covers at least ``min_score`` of the letters.

    Rows are returned unchanged, except that ``fill_labels`` fills a null ``lang`` with the
    prediction. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        documents.select(carried(documents), "text"), model
    )
    meets_threshold = (F.size("spans") > 0) & (F.col("score") >= min_score)
    row = F.col("row")
    if fill_labels and ("lang", "string") in documents.dtypes:
        row = row.withField("lang", F.coalesce("row.lang", "lang_pred"))
    return predictions.filter(meets_threshold).select(row.alias("row")).select("row.*")


def viterbi(
    scores: np.ndarray,
    text_bounds: np.ndarray,
    prior: np.ndarray,
    switch_penalty: float,
) -> np.ndarray:
    """Return each word's label on the best path, vectorized across texts at one word per step."""
    lengths = np.diff(text_bounds)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    step_indices = np.arange(len(scores)) - np.repeat(text_bounds[:-1], lengths)
    packed_indices = step_offsets[step_indices] + np.repeat(length_ranks, lengths)
    steps = list(zip(step_offsets[:-1].tolist(), batch_sizes.tolist()))

    # The forward pass stores the best path score for each label, relative to the best overall.
    trellis = np.empty(scores.shape[::-1], scores.dtype)
    trellis[:, packed_indices] = scores.T
    incoming_scores = prior[:, None]
    for start, batch_size in steps:
        step_scores = trellis[:, start : start + batch_size]
        step_scores += incoming_scores[:, :batch_size]
        step_scores -= step_scores.max(0)
        incoming_scores = np.maximum(step_scores, -switch_penalty)

    labels = trellis.argmax(0)
    columns = np.arange(len(scores))
    keeps_label = trellis >= -switch_penalty
    next_labels = labels[:0]
    for start, batch_size in reversed(steps):
        active = slice(start, start + len(next_labels))
        np.copyto(
            labels[active], next_labels, where=keeps_label[next_labels, columns[active]]
        )
        next_labels = labels[start : start + batch_size]
    return labels[packed_indices]


def _predict(texts: pa.Array, model: LanguageModel, switch_penalty: float) -> pa.Array:
    if not model.languages:
        texts = pa.nulls(len(texts), pa.string())
    words = ScriptWords.of(texts, with_numbers=False)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.text_bounds))
    langs = pa.array([*model.languages, UNDETERMINED])
    labels = np.zeros(0, np.intp)
    fallback = np.full(len(texts), len(model.languages))
    if len(text_indices):
        scores = model.word_scores(words)
        non_empty = np.flatnonzero(np.diff(words.text_bounds))
        labels = viterbi(scores, words.text_bounds, model.prior, switch_penalty)
        text_scores = (
            np.add.reduceat(scores, words.text_bounds[non_empty]) + model.prior
        )
        fallback[non_empty] = text_scores[:, :-1].argmax(1)

    lengths = words.end - words.start
    letter_counts = np.bincount(
        text_indices * len(langs) + labels, lengths, len(texts) * len(langs)
    )
    letter_counts = letter_counts.reshape(len(texts), len(langs))
    total_letters = letter_counts.sum(1)
    letter_counts[:, -1] = 0

    first_words = np.flatnonzero(mark_run_starts(text_indices, labels))
    last_words = np.append(first_words, len(labels))[1:] - 1
    return to_struct_array(
        lang_pred=langs.take(
            np.where(letter_counts.any(1), letter_counts.argmax(1), fallback)
        ),
        score=letter_counts.max(1) / np.maximum(total_letters, 1),
        spans=to_struct_list_array(
            np.searchsorted(first_words, words.text_bounds),
            start=words.start[first_words],
            end=words.end[last_words],
            lang=langs.take(labels[first_words]),
        ),
    )


def _compute_excess_rarity(counts: np.ndarray) -> np.ndarray:
    """Return the background threshold minus each n-gram's highest log frequency in any language.

    Counts are reduced by one (leave-one-out) so that a mislabelled text cannot make its own n-grams
    look common.
    """
    totals = counts.sum(0, np.float64)
    log_freqs = np.log(
        ((counts - 1) / totals).max(1, initial=0) + 1 / (totals.sum() + _NUM_FEATURES)
    )
    baseline = (log_freqs @ counts / totals).min(initial=0)
    return baseline + _RARITY_TOLERANCE * (log_freqs.mean() - baseline) - log_freqs


def _count_features(texts: pa.Array) -> np.ndarray:
    """Return the hashed n-gram counts of the texts, followed by their word counts per script."""
    words = ScriptWords.of(texts, with_numbers=False)
    vocabulary, word_counts = words.words.value_counts().flatten()
    offsets, features = _extract_ngram_features(vocabulary)
    weights = np.repeat(word_counts.to_numpy().astype(float), np.diff(offsets))
    ngram_counts = sum(np.bincount(ids, weights, _NUM_FEATURES + 1) for ids in features)
    return np.append(
        ngram_counts[:_NUM_FEATURES], np.bincount(words.script, minlength=len(SCRIPTS))
    )


def _extract_ngram_features(words: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hash the character n-grams of words padded with boundary markers.

    Return the shared word offsets and one flat feature array per n-gram size. Positions where no
    n-gram starts hold the sentinel ``_NUM_FEATURES``, which scores zero.
    """
    code_points, offsets = flatten_binary_array(words, np.uint32)
    padded = np.pad(np.insert(code_points, offsets, 0), (0, _MAX_NGRAM_SIZE))
    offsets = offsets + np.arange(len(offsets))
    remaining_chars = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1]) + 1
    )
    features = []
    for size in range(1, _MAX_NGRAM_SIZE + 1):
        hashes = rolling_hashes(padded, size)[: offsets[-1]] >> np.uint64(
            64 - _FEATURE_BITS
        )
        features.append(
            np.where(remaining_chars >= size, hashes.view(np.int64), _NUM_FEATURES)
        )
    return offsets, features
