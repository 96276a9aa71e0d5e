"""Column expressions shared by the operators. All of them run in the JVM."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split the text into words on ASCII whitespace. Null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the :func:`words` in the text."""
    return F.size(words(text)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # On ASCII text `lower` gives the same result, and is many times faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``.

    Spark re-evaluates an expression inside an array function for every element, and the optimizer
    may inline a named column there. That would make processing a long text quadratic.
    """
    return F.transform(F.array(value), lambda evaluated: func(evaluated))[0]


def ngram_hashes(tokens: Column, n: int) -> Column:
    """Return the XXH64 hash of each space-joined n-gram of ``tokens``, in order.

    ``tokens`` should come from :func:`evaluate_once`. Fewer than ``n`` tokens yield an empty array.
    """

    def hash_ngram(start: Column) -> Column:
        return F.xxhash64(
            F.concat_ws(" ", *(tokens[start + offset] for offset in range(n)))
        )

    hashes = F.transform(F.sequence(F.lit(0), F.size(tokens) - n), hash_ngram)
    return F.when(F.size(tokens) >= n, hashes).otherwise(
        F.array().cast("array<bigint>")
    )


def document_key() -> Column:
    """Build a compact, null-safe join key from ``doc_id`` and the hash of ``text``."""
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return F.struct(F.col("doc_id"), text_hash.alias("text_hash"))


def wrap_in_struct(
    df: DataFrame, *, without: Sequence[str] = (), **extra_columns: Column
) -> DataFrame:
    """Nest the input columns in a struct named ``row``, alongside ``extra_columns``.

    This avoids name collisions. ``without`` lists columns to drop because the result replaces them.
    """
    temp_name = "_" * (1 + max(map(len, df.columns)))
    with_extras = df.select(
        "*", F.struct(*_alias_columns(extra_columns)).alias(temp_name)
    ).drop(*without)
    wrapped = with_extras.select(F.struct("*").alias("row"))
    unnested = {name: F.col("row")[temp_name][name] for name in extra_columns}
    return wrapped.select(
        F.col("row").dropFields(temp_name).alias("row"), *_alias_columns(unnested)
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
