"""Document-level text statistics used by the quality rules. All are computed in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from repocensus.llm.columns import (
    WORD_PATTERN,
    evaluate_once,
    null_to_empty,
    ngram_hashes,
    words,
)

REPEAT_NGRAM_SIZE = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on that the this to was with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de du en est et la le les par pas pour que qui sur un une "
    "al con del el es esta las los no para por se su una y"
).split()

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_PUNCTUATION_PATTERN = r"[^\p{L}\p{M}\p{N}\s]"
_SENTENCE_END_PATTERN = r"""[\p{L}\p{M}\p{N})"'”»] ?[.!?。।]["'”»)]?\s*$"""


def text_signals(text: Column) -> Column:
    """Return a struct of counts for ``text``. All counts are 0 for null or empty text.

    ================== ==========================================================================
    n_words            tokens delimited by ASCII whitespace
    word_chars         code points in those words
    n_symbols          characters in ``#*$%&|<>``
    n_dup_lines        non-blank lines that duplicate an earlier line
    n_repeat_words     words covered by a repeated 5-gram, including its first occurrence
    n_lines            non-blank lines
    n_sentence_lines   lines that end in terminal punctuation
    n_distinct_words   distinct words
    n_echoes           words equal to the preceding word
    n_stop_words       words in ``STOP_WORDS``, excluding consecutive repeats
    n_capitals         uppercase letters
    n_marks            non-alphanumeric characters in words
    ================== ==========================================================================
    """
    text = null_to_empty(text)

    def compute_signals(split_text: Column) -> Column:
        tokens = split_text["words"]
        lines = split_text["lines"]

        def is_consecutive_repeat(word: Column, index: Column) -> Column:
            return word.eqNullSafe(F.get(tokens, index - 1))

        def is_stop_word(word: Column, index: Column) -> Column:
            return word.isin(STOP_WORDS) & ~is_consecutive_repeat(word, index)

        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": evaluate_once(
                ngram_hashes(tokens, REPEAT_NGRAM_SIZE), _count_repeated_ngram_words
            ),
            "n_lines": F.size(lines),
            "n_sentence_lines": F.size(F.filter(lines, _has_terminal_punctuation)),
            "n_distinct_words": F.size(F.array_distinct(tokens)),
            "n_echoes": F.size(F.filter(tokens, is_consecutive_repeat)),
            "n_stop_words": F.size(F.filter(tokens, is_stop_word)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_marks": F.regexp_count(text, F.lit(_PUNCTUATION_PATTERN)),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return evaluate_once(
        F.struct(words(text).alias("words"), non_blank_lines.alias("lines")),
        compute_signals,
    )


def _has_terminal_punctuation(line: Column) -> Column:
    return F.right(F.rtrim(line), F.lit(8)).rlike(_SENTENCE_END_PATTERN)


def _count_repeated_ngram_words(hashes: Column) -> Column:
    """Count the words covered by n-grams whose hash occurs more than once."""
    ngrams = F.transform(
        hashes, lambda value, index: F.struct(value.alias("hash"), index.alias("start"))
    )
    covered_count = evaluate_once(
        evaluate_once(F.sort_array(ngrams), _find_repeated_ngram_starts),
        _count_covered_words,
    )
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
        covered_count
    )


def _find_repeated_ngram_starts(by_hash: Column) -> Column:
    def is_repeat(ngram: Column, index: Column) -> Column:
        return ngram["hash"].isin(
            F.get(by_hash, index - 1)["hash"], F.get(by_hash, index + 1)["hash"]
        )

    return F.sort_array(F.filter(by_hash, is_repeat)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_NGRAM_SIZE))

    return F.aggregate(
        F.transform(starts, count_newly_covered),
        F.lit(0),
        lambda acc, count: acc + count,
    )
