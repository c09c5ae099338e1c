import re
from collections import Counter

import pytest

from skyledger.llm import language, plans
from skyledger.llm.language import identify_languages, train_profiles
from tests.building import collect_row_counts
from tests.llm.building import (
    document,
    make_documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

ALPHABETS = {"en": "aeiostnrld", "fr": "aeéèiostnu", "ru": "аеиостнрлд"}
TRAINING_DOCUMENTS = [
    document(i, prose(i, 60, letters), lang)
    for lang, letters in ALPHABETS.items()
    for i in range(8)
]


def reference_profile(text, length):
    counts = Counter()
    for word in (f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())):
        counts.update(
            word[i : i + n] for n in (1, 2, 3) for i in range(len(word) - n + 1)
        )
    del counts[" "]
    ranked_ngrams = sorted(
        counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )
    return {ngram: rank for rank, ngram in enumerate(ranked_ngrams[:length])}


def reference_prediction(text):
    doc_profile = reference_profile(text, 50)
    distances = {}
    for lang in ALPHABETS:
        lang_profile = reference_profile(
            " ".join(row[1] for row in TRAINING_DOCUMENTS if row[2] == lang), 200
        )
        distances[lang] = sum(
            abs(lang_profile[ngram] - rank) if ngram in lang_profile else 200
            for ngram, rank in doc_profile.items()
        )
    best_lang = min(distances, key=distances.get)
    return best_lang, pytest.approx(1 - distances[best_lang] / (200 * len(doc_profile)))


@pytest.fixture(scope="module")
def profiles(spark):
    unusable_rows = [
        document(None, "zzz " * 999, None),
        document(1, None, "xx"),
        document(2, "12", "yy"),
    ]
    return train_profiles(
        with_conflicting_columns(
            make_documents(spark, TRAINING_DOCUMENTS + unusable_rows)
        ),
        length=200,
    )


def test_predictions_match_reference_out_of_place_distance(
    spark, profiles, monkeypatch
):
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 500)
    texts = [
        prose(99, num_words, letters).title()
        for letters in ALPHABETS.values()
        for num_words in (1, 5, 300)
    ]
    texts += ["漢字", prose(1, 50) + prose(2, 40_000, ALPHABETS["ru"])]
    df = make_documents(
        spark, [document(i, text, "wrong") for i, text in enumerate(texts)]
    )
    for row in identify_languages(df, profiles, length=50).collect():
        assert (row.lang_pred, row.score) == reference_prediction(row.text)


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    labeled_df = plans.read_corpus_table(spark, sample_dir, "documents")
    held_out_df = (
        plans.predicted_languages(spark, sample_dir)
        .filter("held_out")
        .join(labeled_df, "doc_id")
    )
    outcomes = collect_row_counts(held_out_df.selectExpr("lang = lang_pred AS right"))
    assert outcomes[(True,)] >= 0.98 * outcomes.total() > 150


def test_every_edge_case_row_gets_a_prediction(spark, profiles):
    df = with_conflicting_columns(
        make_documents(spark, [*make_edge_case_rows(), document(1, "12 ?! \u0301 ²")])
    )
    predictions = identify_languages(df, profiles)
    undetermined = collect_row_counts(
        predictions.filter("lang_pred = 'und'"), "doc_id", "score"
    )
    assert undetermined == {(doc_id, 0): 1 for doc_id in (None, 1, 9002, 9003, 9004)}
    assert collect_row_counts(predictions.filter("score BETWEEN 0 AND 1"), "found") == {
        ("extra",): 13
    }


def test_prediction_and_training_handle_empty_input(spark, profiles):
    empty_df = make_documents(spark, [])
    assert identify_languages(empty_df, profiles).collect() == []
    predictions = identify_languages(
        make_documents(spark, TRAINING_DOCUMENTS), train_profiles(empty_df)
    )
    assert set(collect_row_counts(predictions, "lang_pred", "score")) == {("und", 0)}


def test_rejects_profiles_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_PROFILE_ENTRIES", 100)
    with pytest.raises(ValueError):
        train_profiles(make_documents(spark, TRAINING_DOCUMENTS))
