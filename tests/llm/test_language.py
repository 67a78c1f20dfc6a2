"""Test language span detection, held-out accuracy and Viterbi decoding."""

import random
import string
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from fieldlake.llm.arrays import lengths_to_offsets, rolling_hashes
from fieldlake.llm.jobs import (
    language_predictions,
    fit_language_model_on_train_split,
    read_corpus_table,
)
from fieldlake.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
    viterbi,
)
from fieldlake.llm.scripts import SCRIPTS, ScriptWords
from tests.helpers import collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(300, n, lang), lang) for lang in SYLLABLES for n in range(5)
    ]
    invalid_rows = [(1, None, "en"), (2, "123", "digits only"), (3, "unlabelled", None)]
    return train_language_model(
        add_conflicting_columns(documents(spark, rows + invalid_rows), "feature")
    )


def predict(spark, model, *texts, **options):
    predictions = identify_languages(
        documents(spark, enumerate(texts)), model, **options
    )
    return predictions.orderBy("doc_id").collect()


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    offsets = lengths_to_offsets(rng.permutation([0, 1, 2, 5, 5, 7]))
    scores = rng.normal(size=(offsets[-1], 3))
    prior = rng.normal(size=3)
    labels = viterbi(scores, offsets, prior, 0.8)

    def score_path(path, start):
        switches = sum(prev != curr for prev, curr in pairwise(path))
        return (
            prior[path[0]]
            + scores[start + np.arange(len(path)), path].sum()
            - 0.8 * switches
        )

    for start, end in pairwise(np.unique(offsets)):
        best_path = max(
            product(range(3), repeat=end - start),
            key=lambda path: score_path(path, start),
        )
        assert tuple(labels[start:end]) == best_path


def test_splits_words_at_script_boundaries():
    words = ScriptWords.of(
        pa.array([None, "\u0301Abcдом e\u0301x 漢字 42"]), with_numbers=False
    )
    decoded = [word.decode("utf-32-le") for word in words.words.to_pylist()]
    assert decoded == ["abc", "дом", "e\u0301x", "漢", "字"]
    assert [SCRIPTS[script_id] for script_id in words.script] == [
        "Latin",
        "Cyrillic",
        "Latin",
        "Han",
        "Han",
    ]
    assert (words.start.tolist(), words.text_bounds.tolist()) == (
        [1, 4, 8, 12, 13],
        [0, 0, 5],
    )


def test_splits_multilingual_text_into_language_spans(spark, model):
    segments = [
        (generate_text(n, "new", lang), lang)
        for n, lang in ((20, "de"), (60, "es"), (15, "en"))
    ]
    text = " — ".join(segment for segment, _ in segments)
    (prediction,) = predict(spark, model, text)
    assert [
        (text[span.start : span.end], span.lang) for span in prediction.spans
    ] == segments
    letter_counts = [len(segment.replace(" ", "")) for segment, _ in segments]
    assert (prediction.lang_pred, prediction.score) == (
        "es",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )


def test_switch_penalty_suppresses_single_word_spans_unless_script_changes(
    spark, model
):
    with_german, with_russian = (
        f"{generate_text(9, 1)} {word} {generate_text(9, 2)}" for word in ("ber", "на")
    )
    predictions = predict(spark, model, with_german, with_russian)
    assert [[span.lang for span in row.spans] for row in predictions] == [
        ["en"],
        ["en", "ru", "en"],
    ]
    assert len(predict(spark, model, with_german, switch_penalty=0.1)[0].spans) >= 3


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_zero(
    spark, model
):
    *non_alphabetic, greek = predict(
        spark, model, None, "", "12 + 3 😀 \u0301", "λόγος"
    )
    assert [(row.lang_pred, row.score, row.spans) for row in non_alphabetic] == [
        ("und", 0, [])
    ] * 3
    assert model.languages == sorted(SYLLABLES)
    assert greek.lang_pred in model.languages and greek.score == 0


def test_identification_preserves_edge_case_rows_and_input_columns(spark, model):
    docs = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    result = identify_languages(docs.selectExpr("*", "'old' AS Score"), model)
    assert result.columns == [*docs.columns, "lang_pred", "score", "spans"]
    assert collect_rows(result.drop("lang_pred", "score", "spans")) == collect_rows(
        docs
    )
    assert result.filter("score NOT BETWEEN 0 AND 1").isEmpty()


def test_filter_keeps_known_language_rows_unchanged(spark, model):
    texts = [
        generate_text(20, 1),
        None,
        "...",
        "λόγος και the",
        f"{generate_text(9, 1)} {generate_text(9, 1, 'de')}",
    ]
    docs = add_conflicting_columns(documents(spark, enumerate(texts)), "score", "spans")
    assert collect_rows(filter_by_language_score(docs, model)) == collect_rows(
        docs.filter("doc_id IN (0, 4)")
    )


def test_filter_drops_gibberish_and_unseen_languages_from_sample_corpus(
    spark, sample_dir
):
    rng = random.Random(0)

    def generate_gibberish(n_words):
        words = (
            rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))
            for _ in range(n_words)
        )
        return " ".join(map("".join, words))

    finnish = "Kävelimme eilen järven rannalla ja näimme kaksi valkoista joutsenta."
    polish = "Wczoraj spacerowaliśmy nad jeziorem i widzieliśmy dwa białe łabędzie."
    outliers = [
        "qqqq zzzz xxxx",
        finnish,
        polish,
        *(generate_gibberish(rng.randint(5, 60)) for _ in range(200)),
    ]
    corpus = read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    noisy_corpus = corpus.union(
        documents(spark, [(-n, text, "en") for n, text in enumerate(outliers, 1)])
    )
    retained_ids = [
        n
        for (n,) in collect_rows(
            filter_by_language_score(noisy_corpus, train_language_model(noisy_corpus)),
            "doc_id",
        )
    ]
    assert min(retained_ids) >= 0 and len(retained_ids) >= 0.99 * corpus.count()


def test_word_scores_sum_character_ngram_scores(model):
    words = ["a", "thing", "schungß", "ción"]
    actual = model.word_scores(
        ScriptWords.of(pa.array([" ".join(words)]), with_numbers=False)
    )
    latin_indices = [model.languages.index(lang) for lang in ("de", "en", "es")]
    for word, scores in zip(words, actual):
        padded = np.array([0, *map(ord, word), 0])
        spans = [(i, i + size) for i in range(len(padded) - 1) for size in range(1, 5)]
        ngrams = [padded[start:end] for start, end in spans if end <= len(padded)]
        features = [int(rolling_hashes(ngram, len(ngram))[0]) >> 46 for ngram in ngrams]
        total = model.gram_scores[features].sum(0) / 4
        expected = [*(total[latin_indices] - total[latin_indices].max()), total[-1]]
        assert scores[[*latin_indices, -1]] == pytest.approx(expected, abs=1e-4)


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, []))
    assert [row.lang_pred for row in predict(spark, empty_model, "some words")] == [
        "und"
    ]
    assert predict(spark, empty_model) == []
    docs = documents(spark, enumerate(["words", "123", None]))
    assert collect_rows(filter_by_language_score(docs, empty_model), "text") == [
        ("words",)
    ]


def test_training_excludes_held_out_documents(spark):
    # The split uses the CRC-32 of the ID: "2" has remainder 1 and is held out; "1" is not.
    assert fit_language_model_on_train_split(
        documents(spark, [(1, "a", "en"), (2, "b", "xx")])
    ).languages == ["en"]


def test_held_out_accuracy(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "documents").select("doc_id", "lang")
    held_out = (
        language_predictions(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert held_out.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
