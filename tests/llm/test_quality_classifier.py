import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from skyledger.llm import quality_classifier as classifier
from skyledger.llm.plans import read_corpus_table
from skyledger.llm.text_model import fit_logistic, train_text_model
from tests.building import collect_row_counts
from tests.llm.building import (
    document,
    make_documents,
    make_edge_case_rows,
    prose,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def site_columns():
    return {"host": col("source"), "path": col("lang")}


def spam(seed, marks=200):
    return prose(seed).replace(" ", "!!! ", marks)


@pytest.fixture(scope="module")
def model(spark):
    rows = [document(i, prose(i) if i % 2 else spam(i)) for i in range(100)]
    labels = [(i, i % 2) for i in range(100)] + [
        (None, 1),
        (1, None),
        (3, 7),
        (5, 1),
        (9007, 1),
    ]
    return train_text_model(
        with_conflicting_columns(make_documents(spark, rows + make_edge_case_rows())),
        table(spark, labels, LABEL_SCHEMA),
    )


def simulate_site_scores(spark, rates, sample_sizes):
    """Sample binary outcomes at the given rate per host and path, then compute site scores."""
    rng = np.random.default_rng(4)
    samples = [
        (*site_index, float(rng.random() < rate))
        for site_index, rate in np.ndenumerate(rates)
        for _ in range(sample_sizes[site_index])
    ]
    rows = [(*row, content) for content, row in enumerate(samples)]
    scored_df = table(
        spark, rows, "host long, path long, text_score double, content long"
    )
    return classifier.with_site_scores(scored_df).toPandas()


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(1)
    features = np.column_stack([rng.normal(size=(20_000, 2)), np.ones(20_000)])
    labels = rng.logistic(size=20_000) < features @ [2, -1, 0.5]
    assert fit_logistic(features, labels, 0.1) == pytest.approx([2, -1, 0.5], abs=0.08)


def test_error_rates_are_low_on_held_out_documents(spark, sample_dir):
    corpus_df, labels_df = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    trained_model = train_text_model(
        corpus_df, labels_df.where("doc_id % 3 > 0"), max_examples=250
    )
    predictions_df = classifier.classify_quality(
        corpus_df, trained_model, **site_columns()
    )
    confusion_matrix = collect_row_counts(
        predictions_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id"),
        "quality",
        "kept",
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_shrinkage_estimates_have_lower_mse_than_raw_and_global_rates(spark):
    rng = np.random.default_rng(3)
    host_rates = rng.beta(7, 3, (300, 1))
    path_rates = rng.beta(20 * host_rates, 20 * (1 - host_rates), (300, 5))
    scores = simulate_site_scores(
        spark, path_rates, rng.integers(1, 20, path_rates.shape)
    )
    true_rates = path_rates[scores["host"], scores["path"]]
    raw_rates = scores.groupby(["host", "path"])["text_score"].transform("mean")
    shrinkage_mse, *baseline_mses = (
        np.mean((e - true_rates) ** 2)
        for e in (scores["path_score"], raw_rates, raw_rates.mean())
    )
    assert shrinkage_mse < 0.7 * min(baseline_mses)


def test_sites_with_equal_true_rates_shrink_to_global_rate(spark):
    scores = simulate_site_scores(spark, np.full((200, 4), 0.8), np.full((200, 4), 10))
    assert scores["path_score"].between(0.76, 0.84).all()


def test_site_score_changes_only_borderline_predictions(spark, model):
    candidates_df = make_documents(
        spark, [document(marks, spam(7, marks)) for marks in range(100)]
    )
    borderline_text = (
        candidates_df.orderBy(F.abs(model.log_odds(col("text")))).first().text
    )
    generators_by_prefix = {
        "good.example/a/": prose,
        "mixed.example/a/": prose,
        "mixed.example/ads/": spam,
    }
    generators_by_prefix |= {"bad.example/a/": spam}
    rows = [
        (i, make_text(i), f"http://{prefix}{i}")
        for prefix, make_text in generators_by_prefix.items()
        for i in range(40)
    ]
    for site_index, prefix in enumerate(generators_by_prefix):
        texts = {100: borderline_text, 200: prose(200), 300: spam(300)}
        rows += [
            (base_id + site_index, text, f"http://{prefix}")
            for base_id, text in texts.items()
        ]
    pages_df = table(spark, rows, "doc_id long, text string, url string")
    filtered_df = classifier.filter_by_quality(
        pages_df, model, **classifier.url_site(col("url"))
    )
    assert sorted(
        row.doc_id for row in filtered_df.where("doc_id >= 100").collect()
    ) == [100, 101, 200, 201, 202, 203]


def test_classifies_all_edge_case_rows_and_drops_blank_documents(spark, model):
    documents_df = with_conflicting_columns(
        make_documents(spark, make_edge_case_rows() + [document(9008, spam(1))])
    )
    prediction_counts = collect_row_counts(
        classifier.classify_quality(documents_df, model, **site_columns()),
        "doc_id",
        "kept",
    )
    assert prediction_counts.total() == 13
    assert all(
        prediction_counts[doc_id, False] == 1
        for doc_id in (None, 9002, 9003, 9004, 9008)
    )
    assert [
        prediction_counts[doc_id, True] for doc_id in (None, 9005, 9006, 9007, 9008)
    ] == [1, 1, 1, 2, 2]
    filtered_df = classifier.filter_by_quality(documents_df, model, **site_columns())
    assert filtered_df.columns == documents_df.columns
    assert collect_row_counts(filtered_df, "doc_id") == {
        (i,): n for (i, is_kept), n in prediction_counts.items() if is_kept
    }


def test_model_trained_without_labels_keeps_documents(spark):
    documents_df = make_documents(
        spark, [document(1, prose(1)), document(2, spam(2), source="b")]
    )
    neutral_model = train_text_model(documents_df, table(spark, [], LABEL_SCHEMA))
    assert (
        classifier.filter_by_quality(
            documents_df, neutral_model, **site_columns()
        ).count()
        == 2
    )
    assert (
        classifier.classify_quality(
            documents_df.limit(0), neutral_model, **site_columns()
        ).collect()
        == []
    )
