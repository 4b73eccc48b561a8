"""Co-training of two linear classifiers on different feature views of the same rows (Blum and Mitchell, 1998)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from flatmarket.llm.kernels.batches import to_bytes_and_offsets, to_binary_array
from flatmarket.llm.logistic import (
    Linear,
    calibrate,
    fit_logistic,
    loss_sums,
    minimize_loss,
)
from flatmarket.scratch import materialize, scratch_scope
from flatmarket.session import map_concurrently


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters. Training uses up to ``max_labelled`` true labels and all confident pseudo-labels."""

    max_labelled: int = 20_000
    rounds: int = 3
    # Confidence a view needs to emit a pseudo-label. It is skipped if the other view reaches this for the other class.
    confidence: float = 0.95
    # Sample weight of a pseudo-label relative to a true label.
    pseudo_weight: float = 0.3
    penalty: float = 1.0


@dataclass(frozen=True)
class CoTrainedModel:
    """One calibrated classifier per view, keyed by array column name, and a ``blend`` model over their log-odds."""

    classifiers: dict[str, Linear]
    blend: Linear

    def log_odds(self) -> Column:
        view_logits = (
            classifier.log_odds_column(view)
            for view, classifier in self.classifiers.items()
        )
        return sum(
            map(mul, view_logits, self.blend.weights.tolist()), lit(self.blend.bias)
        )


def co_train(
    labelled: pa.Table,
    unlabelled_df: DataFrame,
    views: tuple[str, str],
    settings: CoTrainingSettings,
) -> CoTrainedModel:
    """Co-train from a sample with both view columns, a binary ``label`` and a ``held_out`` flag for calibration rows.

    In each round, both classifiers score one shard of the unlabelled rows, and each one's confident predictions become
    pseudo-labels for the other. Pseudo-labelled rows stay on the executors; only aggregates are collected. Finally,
    the blend weights are fitted on the true labels so that a weak view cannot override a strong one.
    """
    labels = labelled["label"].to_numpy().astype(float)
    held_out = labelled["held_out"].to_numpy()
    if len(set(labels[~held_out])) < 2:
        return CoTrainedModel(
            {},
            Linear(
                np.zeros(0),
                float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))),
            ),
        )

    features = {view: _to_matrix(labelled[view]) for view in views}
    train_data = {
        view: (features[view][~held_out], labels[~held_out], np.ones((~held_out).sum()))
        for view in views
    }
    base_models = {
        view: fit_logistic(*train_data[view], settings.penalty) for view in views
    }
    pseudo_label_dfs = []

    def calibrate_on_holdout(
        classifier: Linear, labelled_features: np.ndarray
    ) -> Linear:
        if len(set(labels[held_out])) < 2:
            return classifier
        logits = classifier.log_odds(labelled_features[held_out])
        return classifier.then(
            calibrate(logits, labels[held_out], np.ones(len(logits)))
        )

    def refit(view: str) -> Linear:
        view_df = (
            reduce(lambda a, b: a.union(b), pseudo_label_dfs)
            .filter(col("pupil") == view)
            .drop("pupil")
        )

        def compute_loss_sums(weights: np.ndarray) -> np.ndarray:
            return loss_sums(
                *train_data[view], weights
            ) + settings.pseudo_weight * _pseudo_label_loss_sums(view_df, weights)

        return minimize_loss(compute_loss_sums, base_models[view], settings.penalty)

    classifiers = {
        view: calibrate_on_holdout(base_models[view], features[view]) for view in views
    }
    with scratch_scope():
        for round_index in range(settings.rounds):
            pseudo_label_dfs.append(
                materialize(
                    _generate_pseudo_labels(
                        unlabelled_df, classifiers, round_index, settings
                    )
                )
            )
            base_models = dict(
                zip(views, map_concurrently(unlabelled_df.sparkSession, refit, views))
            )
            classifiers = {
                view: calibrate_on_holdout(base_models[view], features[view])
                for view in views
            }

    view_logits = np.column_stack(
        [classifiers[view].log_odds(features[view]) for view in views]
    )
    blend = fit_logistic(view_logits, labels, np.ones(len(labels)), settings.penalty)
    return CoTrainedModel(classifiers, calibrate_on_holdout(blend, view_logits))


def _generate_pseudo_labels(
    unlabelled_df: DataFrame,
    classifiers: dict[str, Linear],
    round_index: int,
    settings: CoTrainingSettings,
) -> DataFrame:
    """Return one round's pseudo-labels as ``pupil`` (the student view), ``inputs`` (packed features) and ``target``.

    Each row is hashed to exactly one round, so it is never pseudo-labelled again in a later round.
    """
    views = list(classifiers)
    threshold = float(np.log(settings.confidence / (1 - settings.confidence)))

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            features = {
                view: _to_matrix(pa.chunked_array([batch[view]])) for view in views
            }
            for teacher, student in (views, views[::-1]):
                teacher_logits, student_logits = (
                    classifiers[view].log_odds(features[view])
                    for view in (teacher, student)
                )
                is_accepted = (np.abs(teacher_logits) >= threshold) & (
                    np.sign(teacher_logits) * student_logits > -threshold
                )
                feature_bytes = features[student].astype(np.float32).view(np.uint8)
                inputs = to_binary_array(
                    feature_bytes.ravel(),
                    np.arange(len(batch) + 1) * feature_bytes.shape[1],
                )
                pseudo_labels = {
                    "pupil": pa.repeat(student, len(batch)),
                    "inputs": inputs,
                    "target": teacher_logits > 0,
                }
                yield pa.record_batch(pseudo_labels).filter(is_accepted)

    shard_df = unlabelled_df.filter(
        pmod(xxhash64(*unlabelled_df.columns), lit(settings.rounds)) == round_index
    )
    return _coalesce_to_parallelism(shard_df.select(*views)).mapInArrow(
        label_batches, "pupil string, inputs binary, target boolean"
    )


def _pseudo_label_loss_sums(
    pseudo_label_df: DataFrame, weights: np.ndarray
) -> np.ndarray:
    """Aggregate ``loss_sums`` over all pseudo-labelled rows. Each task returns one vector regardless of row count."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_sums)
        for batch in batches:
            features = (
                to_bytes_and_offsets(batch["inputs"])[0]
                .view(np.float32)
                .reshape(len(batch), len(weights) - 1)
            )
            sums += loss_sums(
                features,
                batch["target"].to_numpy(zero_copy_only=False),
                np.ones(len(batch)),
                weights,
            )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    n_sums = 1 + len(weights) + len(weights) ** 2
    partial_sums = (
        _coalesce_to_parallelism(pseudo_label_df)
        .mapInArrow(sum_partition, "sums binary")
        .collect()
    )
    return sum((np.frombuffer(row.sums) for row in partial_sums), np.zeros(n_sums))


def _coalesce_to_parallelism(df: DataFrame) -> DataFrame:
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def _to_matrix(list_array: pa.ChunkedArray) -> np.ndarray:
    return list_array.combine_chunks().flatten().to_numpy().reshape(len(list_array), -1)
