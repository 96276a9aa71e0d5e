"""Line-level deduplication of boilerplate, such as footers and cookie notices, across documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repocensus.distributed.skew import spread_join
from repocensus.llm.columns import (
    WHITESPACE,
    ascii_lower,
    evaluate_once,
    wrap_in_struct,
    document_key,
    null_to_empty,
)
from repocensus.scratch import staged

_HASH_COLUMNS = ["hash_high", "hash_low"]


def drop_common_lines(
    documents: DataFrame,
    *,
    min_documents: int = 5,
    min_chars: int = 40,
    counts: bool = True
) -> DataFrame:
    """Remove common lines from ``text``, adding ``n_lines`` and ``n_dropped`` if ``counts`` is set.

    Texts are split on line feeds. Each line is normalised to a key by trimming ASCII whitespace and
    lower-casing A to Z. A key is common if it has at least ``min_chars`` code points and occurs in
    at least ``min_documents`` documents. Its lines are kept only in the one with the largest
    ``doc_id``, so no content disappears from the corpus. Keys are compared by a 128-bit hash.

    All rows and columns are preserved, except that the added columns overwrite any of the same name.
    A null or empty text counts as one empty line and is returned as an empty string. Rows that share
    a ``doc_id`` count as one document, as do all rows with a null id, which sorts lowest.

    Only hashes and positions are shuffled per line. The texts are shuffled once, in the final join.
    """
    line_hashes = staged(_hash_lines(documents, min_chars))
    common_lines = staged(
        line_hashes.select(*_HASH_COLUMNS, "document.doc_id")
        .distinct()
        .groupBy(*_HASH_COLUMNS)
        .agg(F.count("*").alias("holders"), F.max("doc_id").alias("keeper"))
        .filter(F.col("holders") >= min_documents)
    )
    lines_to_drop = staged(
        spread_join(line_hashes, common_lines, _HASH_COLUMNS)
        .filter(~F.col("document.doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("document")
        .agg(F.collect_set("position").alias("dropped"))
    )

    text = null_to_empty("row.text")
    dropped_positions = F.col("dropped")
    cleaned_text = F.when(dropped_positions.isNull(), text).otherwise(
        _remove_lines(text, dropped_positions)
    )
    newline_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
    count_cols = ["n_lines", "n_dropped"] if counts else []
    # Never broadcast lines_to_drop: it grows with the corpus, and its on-disk size is a poor estimate
    # of its in-memory size. Forcing a shuffle hash join also keeps the plan the same at any scale.
    return (
        wrap_in_struct(documents, without=count_cols, document=document_key())
        .join(lines_to_drop.hint("shuffle_hash"), "document", "left")
        .select(
            F.col("row").withField("text", cleaned_text).alias("row"),
            (newline_count + 1).cast("bigint").alias("n_lines"),
            F.coalesce(F.array_size(dropped_positions), F.lit(0))
            .cast("bigint")
            .alias("n_dropped"),
        )
        .select("row.*", *count_cols)
    )


def _hash_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return ``document, position`` and the hash of each normalised line that meets ``min_chars``."""
    keyed = documents.select(document_key().alias("document"), "text")
    lines = keyed.select(
        "document", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    return (
        lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .filter(F.length("line") >= min_chars)
        .withColumn("key", ascii_lower(F.col("line")))
        .select(
            "document",
            "position",
            F.xxhash64("key").alias("hash_high"),
            F.xxhash64(F.lit(1), "key").alias("hash_low"),
        )
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.concat_ws(
            "\n", F.transform(remaining_positions, lambda position: lines[position])
        )

    return evaluate_once(F.split(text, "\n"), join_remaining_lines)
