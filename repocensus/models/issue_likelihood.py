"""Predict from listings alone whether an analysis will find issues, using logistic regression."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repocensus.distributed.ranking import add_running_totals
from repocensus.functions.entries import has_entry
from repocensus.models.features import count_repo_extensions
from repocensus.models.training import Learner
from repocensus.operators.campaign import build_issue_labels

# Total L2 regularisation. It is divided by the number of examples, so it weakens with more labels.
L2_PENALTY = 10.0
# Fitting stops when an iteration improves by less than this tolerance. The iteration limit only
# guards against non-convergence.
TOLERANCE = 1e-3
MAX_PASSES = 1000


def train_issue_model(lines: DataFrame, log_lines: DataFrame, output: str) -> DataFrame:
    """Train the model, save it with its ROC AUC, and return ``repo_id, has_issues, score``.

    ``has_issues`` is null for repositories without an analysis run. Identical entries always give
    identical scores. If all labelled repositories have the same features as a given repository,
    its score is 0.5.
    """
    labels = build_issue_labels(log_lines).withColumnRenamed("has_issues", "label")
    return _LEARNER.train(lines, labels, output).withColumnRenamed(
        "label", "has_issues"
    )


def score_repos(lines: DataFrame, output: str) -> DataFrame:
    """Return ``repo_id, score`` using the model saved under ``output``."""
    return _LEARNER.apply(lines, output)


def _extract_features(lines: DataFrame) -> DataFrame:
    return count_repo_extensions(lines, has_entry(F.col("line")))


def _fit(examples: DataFrame, counts: dict) -> PipelineModel:
    regression = LogisticRegression(
        family="binomial",
        regParam=L2_PENALTY / sum(counts.values()),
        standardization=False,
        maxIter=MAX_PASSES,
        tol=TOLERANCE,
    )
    training_data = examples.withColumn("label", F.col("label").cast("double"))
    return PipelineModel([regression.fit(training_data)])


def _predict(model: PipelineModel | None, rows: DataFrame) -> DataFrame:
    if model is None:
        return rows.withColumn("score", F.lit(0.5))
    score = vector_to_array(F.col("probability"))[1].alias("score")
    return model.transform(rows).select(*rows.columns, score)


def _has_converged(model: PipelineModel) -> bool:
    return model.stages[0].summary.totalIterations < MAX_PASSES


def _evaluate(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC: the probability that a repository with issues scores above one without.

    Ties count as half.
    """
    positives = F.col("with_issues")
    negatives = F.col("clean")
    counts_by_score = predictions.groupBy(F.lit(True).alias("held_out"), "score").agg(
        F.count_if("label").alias("with_issues"),
        F.count_if(~F.col("label")).alias("clean"),
    )
    negative_share_below = F.try_divide(
        F.col("running_weight") - negatives / 2, "group_weight"
    )
    return add_running_totals(counts_by_score, ["held_out"], "score", negatives).agg(
        F.sum(positives + negatives).alias("held_out_repos"),
        F.try_divide(F.sum(positives * negative_share_below), F.sum(positives)).alias(
            "area_under_roc"
        ),
    )


_LEARNER = Learner(
    _extract_features, _fit, _predict, _evaluate, _has_converged, may_part_twins=False
)
