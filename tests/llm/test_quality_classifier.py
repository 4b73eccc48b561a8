import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from flatmarket.llm.cotraining import CoTrainingSettings, co_train
from flatmarket.llm.logistic import calibrate, fit_logistic
from flatmarket.llm.quality_classifier import classify_quality, drop_rejected
from flatmarket.sources.tables import read_table
from tests.llm.support import DOCUMENT_SCHEMA, generate_text, collect_sorted_rows, table
from tests.support import data_dir

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}


def test_accuracy_on_held_out_labels(spark):
    docs, labels = (
        read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    scored_df = classify_quality(docs, labels.filter("doc_id % 3 > 0")).join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    metrics = scored_df.selectExpr(
        "avg(int((quality_probability >= 0.5) = (quality = 1)))",
        "avg(int((toxic_probability > 0.5) = (toxic = 1)))",
        "avg(int(kept)) FILTER (WHERE quality = 1 AND toxic = 0)",
        "avg(int(NOT kept)) FILTER (WHERE quality = 0 OR toxic = 1)",
    ).first()
    assert min(metrics[:3]) > 0.97 and metrics[3] > 0.9, metrics


def test_held_out_toxicity_recall_per_language(spark):
    docs, labels = (
        read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    toxic_df = docs.select("doc_id", "lang").join(
        labels.filter("doc_id % 3 = 0 AND toxic = 1"), "doc_id"
    )
    scored_df = classify_quality(docs, labels.filter("doc_id % 3 > 0")).join(
        toxic_df, "doc_id"
    )
    recall = dict(
        scored_df.groupBy("lang")
        .agg(expr("avg(int(toxic_probability > 0.5))"))
        .collect()
    )
    assert len(recall) == 4 and min(recall.values()) > 0.7, recall


def test_learns_every_toxic_word_in_large_vocabulary(spark):
    # Synthetic texts containing 300 distinct toxic words.
    texts = [
        f"{generate_text(n, 20)} {'fine' if n // 300 % 3 else 'rude'}{n % 300}"
        for n in range(8_100)
    ]
    docs = table(
        spark,
        [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    labels = table(
        spark, [(n, 1, int("rude" in texts[n])) for n in range(7_200)], LABEL_SCHEMA
    )
    rejected_df = classify_quality(docs, labels).filter("doc_id >= 7200 AND NOT kept")
    assert collect_sorted_rows(rejected_df, "doc_id") == [
        (n,) for n in range(7_200, 7_500)
    ]


def test_co_training_learns_features_absent_from_labelled_data(spark):
    # In each view, features 0 and 2 indicate class 0, and 1 and 3 class 1. Labelled rows use only features 0 and 1.
    rng = np.random.default_rng(10)

    def make_table(classes, features_per_class):
        views = {
            view: np.eye(4)[
                classes + 2 * rng.integers(features_per_class, size=len(classes))
            ].tolist()
            for view in "ab"
        }
        return pa.table({"row_no": np.arange(len(classes)), **views})

    classes = np.arange(400) % 2
    labelled = (
        make_table(classes, 1)
        .append_column("label", [classes])
        .append_column("held_out", [np.arange(400) < 200])
    )
    unlabelled = spark.createDataFrame(make_table(classes, 2))
    baseline, co_trained = (
        co_train(labelled, unlabelled, ("a", "b"), CoTrainingSettings(rounds=rounds))
        for rounds in (0, 2)
    )
    for view in "ab":
        assert baseline.classifiers[view].log_odds(np.eye(4)[2:]) == pytest.approx(
            [0, 0], abs=0.01
        )
        negative_logit, positive_logit = co_trained.classifiers[view].log_odds(
            np.eye(4)[2:]
        )
        assert negative_logit < -1 and positive_logit > 1


def test_co_training_uses_all_confident_pseudo_labels(spark):
    # View a is confident on every unlabelled row, while view b gets only features absent from the labelled data.
    labels = np.arange(400) % 2
    latent_labels = np.arange(5_000) % 2
    features = np.eye(4)[labels].tolist()
    labelled = pa.table(
        {"a": features, "b": features, "label": labels, "held_out": np.zeros(400, bool)}
    )
    views = {
        "a": np.eye(4)[latent_labels].tolist(),
        "b": np.eye(4)[latent_labels + 2].tolist(),
    }
    unlabelled = spark.createDataFrame(
        pa.table({"row_no": np.arange(5_000), **views})
    ).repartition(3)
    student_model = co_train(
        labelled, unlabelled, ("a", "b"), CoTrainingSettings()
    ).classifiers["b"]

    sample_weights = np.repeat([1, 0.3], [400, 5_000])
    expected = fit_logistic(
        np.eye(4)[np.append(labels, latent_labels + 2)],
        np.append(labels, latent_labels),
        sample_weights,
        1.0,
    )
    assert student_model.weights == pytest.approx(expected.weights, abs=0.01)


def test_calibration_recovers_true_probabilities():
    scores = np.repeat(np.linspace(-2, 2, 9), 2)
    labels = np.tile([0.0, 1.0], 9)
    probabilities = 1 / (1 + np.exp(1 - 3 * scores))
    model = calibrate(
        scores, labels, 10_000 * np.where(labels == 1, probabilities, 1 - probabilities)
    )
    assert (model.weights[0], model.bias) == pytest.approx((3, -1), abs=0.01)


def test_edge_case_rows_and_labels(spark):
    # Every third text is a synthetic low-quality example.
    texts = [
        (
            generate_text(n, 80)
            if n % 3
            else generate_text(n, 80).upper().replace(" ", "!!! ")
        )
        for n in range(150)
    ]
    rows = [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)]
    rows += [rows[148], (None, texts[1], None, None, None), (200, None, "", "", -1)]
    rows += [(201, generate_text(0, 150_000), "en", "", 9)]
    labels = [(n, int(n % 3 > 0), 0) for n in range(120)]
    labels += [labels[1], (2, 0, 0), (None, 0, 1), (999, 0, 1), (121, None, None)]
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    labels = table(spark, labels, LABEL_SCHEMA)

    accepted_df = drop_rejected(docs, labels)
    assert accepted_df.columns == docs.columns
    accepted_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(accepted_df, "doc_id")
        if doc_id != 200
    ]
    assert sorted(accepted_ids, key=str) == sorted(
        [*(n for n in range(150) if n % 3), 148, None, 201], key=str
    )


def test_empty_tables(spark):
    docs = table(spark, [(1, "a", "en", "web", 1)], DOCUMENT_SCHEMA)
    labels = table(spark, [(1, 1, 0)], LABEL_SCHEMA)
    assert collect_sorted_rows(
        classify_quality(docs, labels.filter(lit(False))), "quality_probability", "kept"
    ) == [(0.5, True)]
    assert classify_quality(docs.limit(0), labels).collect() == []
