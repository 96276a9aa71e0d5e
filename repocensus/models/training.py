"""Train models on listings with cross-validation, giving each repository an out-of-fold prediction."""

from collections import Counter
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from repocensus.models.features import build_vectorizer, vectorize
from repocensus.scratch import checkpoint_eagerly
from repocensus.sinks.tables import write_table

NUM_FOLDS = 3


@dataclass(frozen=True)
class Learner:
    """Training and inference for one model type.

    The output folder holds ``predictions``, ``metrics`` and the ``model``.
    """

    describe: Callable[[DataFrame], DataFrame]
    """Extracts the extension counts used as features from listing lines."""
    fit: Callable[[DataFrame, dict], PipelineModel]
    """Fits a model given ``features, label`` rows and the row count per label."""
    predict: Callable[[PipelineModel | None, DataFrame], DataFrame]
    """Adds prediction columns to rows with ``features``. The model is None without training data."""
    evaluate: Callable[[DataFrame], DataFrame]
    """Computes one row of metrics from the predictions for labelled repositories."""
    has_converged: Callable[[PipelineModel], bool]
    """Checks whether a fit converged. The metrics report whether all fits did."""
    may_part_twins: bool
    """Whether identical feature vectors may be split across folds if one fold has all the labels."""

    def train(self, lines: DataFrame, labels: DataFrame, output: str) -> DataFrame:
        """Return predictions for all repositories in ``lines``, given ``repo_id, label`` for some.

        Each fold is predicted by a model trained on the other folds, so the metrics reflect
        held-out repositories. The saved model is trained on all labelled data.
        """
        extension_counts = checkpoint_eagerly(self.describe(lines))
        vectorizer = build_vectorizer(extension_counts)
        examples = checkpoint_eagerly(
            vectorize(extension_counts, vectorizer).join(labels, "repo_id", "left")
        )
        fold, fold_counts = _assign_folds(
            examples.dropna(subset="label"), self.may_part_twins
        )

        def fit_excluding_fold(held_out_fold: int) -> PipelineModel | None:
            label_counts = Counter()
            for row in fold_counts:
                if row.fold != held_out_fold:
                    label_counts[row.label] += row.repos
            training_data = examples.dropna(subset="label").filter(
                fold != held_out_fold
            )
            return self.fit(training_data, label_counts) if label_counts else None

        # No row is assigned to fold NUM_FOLDS, so the last model is trained on all labelled rows.
        with ThreadPoolExecutor() as pool:
            wrap_target = inheritable_thread_target(lines.sparkSession)
            futures = [
                pool.submit(wrap_target(fit_excluding_fold), i)
                for i in range(NUM_FOLDS + 1)
            ]
        *fold_models, full_model = (future.result() for future in futures)

        fold_predictions = [
            self.predict(model, examples.filter(fold == i))
            for i, model in enumerate(fold_models)
        ]
        predictions = reduce(DataFrame.unionByName, fold_predictions).drop("features")
        predictions = write_table(predictions, f"{output}/predictions")
        converged = all(
            map(self.has_converged, filter(None, [*fold_models, full_model]))
        )
        metrics = self.evaluate(predictions.dropna(subset="label"))
        metrics.withColumn("converged", F.lit(converged)).write.json(
            f"{output}/metrics"
        )
        if full_model:
            PipelineModel([vectorizer, *full_model.stages]).save(f"{output}/model")
        return predictions

    def apply(self, lines: DataFrame, output: str) -> DataFrame:
        """Score the repositories in new listings using the model saved under ``output``."""
        vectorizer, *stages = PipelineModel.load(f"{output}/model").stages
        features = vectorize(self.describe(lines), vectorizer)
        return self.predict(PipelineModel(stages), features).drop("features")


def _assign_folds(
    labelled: DataFrame, allow_split_duplicates: bool
) -> tuple[Column, list[Row]]:
    """Return the fold assignment column and the number of ``repos`` per ``fold`` and ``label``.

    Folds are assigned by hashing the features, so repository names do not affect predictions and
    labels cannot leak between identical forks. If all labelled rows fall into one fold, that fold's
    model has no training data. Only in that case, and only if ``allow_split_duplicates`` is set,
    the labelled repository with the smallest ``repo_id`` gets its own fold instead.
    """

    def count_by_fold_and_label(fold: Column) -> list[Row]:
        groups = labelled.groupBy(fold.alias("fold"), "label")
        return groups.agg(
            F.count("*").alias("repos"), F.min("repo_id").alias("first")
        ).collect()

    fold = F.pmod(F.xxhash64("features"), F.lit(NUM_FOLDS))
    fold_counts = count_by_fold_and_label(fold)
    if allow_split_duplicates and len({row.fold for row in fold_counts}) == 1:
        is_first_repo = F.col("repo_id") == min(row.first for row in fold_counts)
        fold = F.when(is_first_repo, 0).otherwise(1)
        fold_counts = count_by_fold_and_label(fold)
    return fold, fold_counts
