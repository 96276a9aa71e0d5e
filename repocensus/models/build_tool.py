"""Predict a repository's build tool from its file extensions using multinomial naive Bayes."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repocensus.functions.entries import extension
from repocensus.functions.markers import CORE_MARKERS, is_marker
from repocensus.functions.paths import base_name
from repocensus.models.features import count_repo_extensions
from repocensus.models.training import Learner
from repocensus.operators.indexers import tag_repos

# Most extensions are rare, so add-one (Laplace) smoothing would outweigh the observed counts.
SMOOTHING = 0.1


def train_build_tool_model(lines: DataFrame, output: str) -> DataFrame:
    """Train the model and save it with its accuracy metrics under ``output``.

    Returns ``repo_id, known_tag, predicted_tag, confidence``. ``known_tag`` is set only for
    repositories with exactly one of the core markers.
    """
    tags_by_repo = tag_repos(lines, CORE_MARKERS).groupBy("repo_id")
    labels = tags_by_repo.agg(F.when(F.count("*") == 1, F.min("tag")).alias("label"))
    return _LEARNER.train(lines, labels, output).withColumnRenamed("label", "known_tag")


def suggest_build_tools(lines: DataFrame, output: str) -> DataFrame:
    """Return ``repo_id, predicted_tag, confidence`` using the model saved under ``output``."""
    return _LEARNER.apply(lines, output)


def _extract_features(lines: DataFrame) -> DataFrame:
    """Count extensions per repository, excluding build files at any depth to avoid label leakage."""
    line = F.col("line")
    is_build_file = is_marker(base_name(line), *CORE_MARKERS.values())
    return count_repo_extensions(lines, extension(line).isNotNull() & ~is_build_file)


def _fit(examples: DataFrame, counts: dict) -> PipelineModel:
    tags = sorted(counts)
    indexed = examples.withColumn(
        "label", F.array_position(F.lit(tags), F.col("label")) - 1
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_tag", labels=tags
    )
    return PipelineModel([NaiveBayes(smoothing=SMOOTHING).fit(indexed), label_decoder])


def _predict(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    if model is None:
        null_col = F.lit(None)
        return rows.withColumns(
            {
                "predicted_tag": null_col.cast("string"),
                "confidence": null_col.cast("double"),
            }
        )
    confidence = F.array_max(vector_to_array(F.col("probability"))).alias("confidence")
    return model.transform(rows).select(*rows.columns, "predicted_tag", confidence)


def _evaluate(predictions: DataFrame) -> DataFrame:
    label_stats = predictions.groupBy("label").agg(
        F.count("*").alias("repos"),
        F.count_if(F.col("predicted_tag") == F.col("label")).alias("hits"),
    )
    return label_stats.agg(
        F.sum("repos").alias("held_out_repos"),
        (F.sum("hits") / F.sum("repos")).alias("accuracy"),
        (F.max("repos") / F.sum("repos")).alias("commonest_tag_share"),
    )


# Naive Bayes is fitted exactly in a single counting pass, so it needs no convergence check.
_LEARNER = Learner(
    _extract_features,
    _fit,
    _predict,
    _evaluate,
    has_converged=lambda model: True,
    may_part_twins=True,
)
