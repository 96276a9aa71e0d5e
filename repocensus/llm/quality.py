"""Quality filtering by weak supervision.

Requiring every rule to pass would drop good documents that fail a single rule. Instead, each rule
votes or abstains, rule accuracies are learned from their agreement across the corpus, and each
document is scored by the posterior probability that it is good. No Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repocensus.llm.columns import wrap_in_struct
from repocensus.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from repocensus.llm.quality_signals import text_signals
from repocensus.scratch import staged

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_EMPTY_RANGE = (inf, inf)


@dataclass(frozen=True)
class LabelingRule:
    """A labeling function based on the ratio of two :func:`text_signals`.

    Votes ``GOOD`` if ``part / whole`` is in the closed range ``good``, and ``BAD`` if it is in
    ``bad``. Otherwise, or if ``whole`` is below ``min_whole``, the rule abstains.
    """

    name: str
    part: str
    whole: str
    good: tuple[float, float] = _EMPTY_RANGE
    bad: tuple[float, float] = _EMPTY_RANGE
    min_whole: int = 1

    def vote(self, signals: Column) -> Column:
        """Return ``GOOD``, ``BAD`` or ``ABSTAIN`` for a struct of ``signals``."""
        denominator = signals[self.whole]
        ratio = F.when(
            denominator >= self.min_whole, F.try_divide(signals[self.part], denominator)
        )
        label = F.when(ratio.between(*self.good), GOOD).when(
            ratio.between(*self.bad), BAD
        )
        return label.otherwise(ABSTAIN)


# Only rules that detect prose vote GOOD: the absence of one defect says little about the others.
RULES = (
    LabelingRule(
        "stop_words",
        "n_stop_words",
        "n_words",
        good=(0.12, 0.7),
        bad=(0, 0.04),
        min_whole=20,
    ),
    LabelingRule(
        "punctuation",
        "n_marks",
        "word_chars",
        good=(0.005, 0.07),
        bad=(0.11, 1),
        min_whole=150,
    ),
    LabelingRule(
        "sentences", "n_sentence_lines", "n_lines", good=(0.8, 1), bad=(0, 0.2)
    ),
    LabelingRule("symbols", "n_symbols", "n_words", bad=(0.1, inf)),
    LabelingRule("shouting", "n_capitals", "word_chars", bad=(0.3, 1)),
    LabelingRule("long_words", "word_chars", "n_words", bad=(12, inf)),
    LabelingRule(
        "vocabulary", "n_distinct_words", "n_words", bad=(0, 0.2), min_whole=20
    ),
    LabelingRule("echoes", "n_echoes", "n_words", bad=(0.3, 1)),
    LabelingRule("repeated_lines", "n_dup_lines", "n_lines", bad=(0.3, 1)),
    LabelingRule("repeated_phrases", "n_repeat_words", "n_words", bad=(0.15, 1)),
)


@dataclass(frozen=True)
class QualityAssessment:
    """The result of :func:`assess_quality`: the fitted ``model`` and the scored rows."""

    model: LabelModel
    _judged: DataFrame

    def scores(self) -> DataFrame:
        """Return ``doc_id``, the signals, and ``base_failed, kept, quality, votes`` per row."""
        score_columns = ["base_failed", "kept", "quality", "votes"]
        return self._judged.select("row.doc_id", "signals.*", *score_columns)

    def kept(self) -> DataFrame:
        """Return the rows that passed the filter, with their retained input columns."""
        return self._judged.filter("kept").select("row.*")


def assess_quality(
    documents: DataFrame,
    *,
    rules: Sequence[LabelingRule] = RULES,
    min_quality: float = 0.5,
    carry_text: bool = True,
) -> QualityAssessment:
    """Fit a label model and score the ``text`` of every row.

    ``base_failed`` flags texts that are rejected regardless of the votes: those with fewer than
    ``MIN_WORDS`` words, including null and empty ones, and those with more than
    ``MAX_REPEAT_PERCENT`` of their words in repeated phrases. Any other text is ``kept`` if its
    posterior ``quality`` is at least ``min_quality``.

    Each row is scored and counted independently, so duplicate rows and null ids need no special
    handling. Other columns may have any name. Empty input produces no rows and a model with its
    initial parameters.

    The texts are read once and never shuffled. Rows are materialized with their signals for model
    fitting; pass ``carry_text=False`` if you do not need ``text`` in the output.
    """
    excluded_columns = [] if carry_text else ["text"]
    with_signals = wrap_in_struct(
        documents, without=excluded_columns, signals=text_signals(F.col("text"))
    )
    with_signals = staged(with_signals, bulky=carry_text)
    signals = F.col("signals")
    votes = {rule.name: rule.vote(signals) for rule in rules}
    model = fit_label_model(with_signals, votes)

    is_repetitive = (
        100 * signals["n_repeat_words"] > MAX_REPEAT_PERCENT * signals["n_words"]
    )
    scored = with_signals.withColumns(
        {
            "base_failed": (signals["n_words"] < MIN_WORDS) | is_repetitive,
            "quality": model.probability(votes),
            "votes": F.struct(*(vote.alias(name) for name, vote in votes.items())),
        }
    )
    passes_filter = ~F.col("base_failed") & (F.col("quality") >= min_quality)
    return QualityAssessment(model, scored.withColumn("kept", passes_filter))
