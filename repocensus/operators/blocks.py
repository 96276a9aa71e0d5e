"""Detect rule *blocks* in logs: the lines from a rule's begin line through the next done line.

Blocks do not nest. A begin line opens one only if none is open, and a done line closes one only if
one is open. A line can match both patterns, e.g. ``rule: abandoned, entrypoints: 3``. Each line
therefore sets, clears, toggles or preserves a boolean state, and the state before a line is

    the value from the last line that set or cleared it, inverted once per toggling line since.

This needs only a running count and a forward fill, so window functions compute it without a loop.

A whole chunk of lines also sets, clears, toggles or preserves the state. For long logs, the same
formula is applied to one summary row per chunk to derive each chunk's initial state, and all chunks
are then processed in parallel. Logs of ordinary length skip this step and need a single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from repocensus.functions import log_patterns as patterns
from repocensus.operators.chunks import (
    CHUNK_KEYS,
    CHUNK_LINES,
    chunk_logs,
    log_chunks_window,
    preceding_frame,
    is_first_occurrence,
    chunk_lines_window,
    cumulative_frame,
    whole,
)

RULE_FIELDS = [
    "begin_rule_id",
    "entry_digits",
    "issues_rule_id",
    "issue_digits",
    "is_done",
]
_CHUNK_STATE_COLUMNS = [
    "starts_open",
    "blocks_before",
    "opener_before",
    "issues_before",
    "last_done",
]


def with_rule_fields(log_lines: DataFrame) -> DataFrame:
    """Add ``RULE_FIELDS``: rule id and count digits of begin/issues matches, and ``is_done``."""
    line = F.col("line")
    begin = F.col("begin_match")
    issues = F.col("issues_match")
    matched = log_lines.withColumns(
        {
            "begin_match": patterns.begin_match(line),
            "issues_match": patterns.issues_match(line),
        }
    )
    return matched.select(
        *log_lines.columns,
        patterns.extract_rule_id(begin).alias("begin_rule_id"),
        patterns.extract_count_digits(begin).alias("entry_digits"),
        patterns.extract_rule_id(issues).alias("issues_rule_id"),
        patterns.extract_count_digits(issues).alias("issue_digits"),
        patterns.is_done(line).alias("is_done"),
    )


def parse_rule_lines(log_lines: DataFrame) -> DataFrame:
    """Return ``source_path, line_order`` and the ``RULE_FIELDS`` for each distinct rule line."""
    rule_lines = with_rule_fields(
        log_lines.filter(patterns.is_rule_line(F.col("line")))
    )
    return rule_lines.select("source_path", "line_order", *RULE_FIELDS).distinct()


def track_blocks(
    log_lines: DataFrame,
    *,
    also: Column | None = None,
    from_opener: Sequence[str] = (),
    chunk_lines: int = CHUNK_LINES,
) -> DataFrame:
    """Annotate rule lines, and any other lines matching ``also``, with their block state.

    Rows are deduplicated and returned with the ``RULE_FIELDS`` and:

    ``begin``, ``issues``
        the ``line_order`` and ``count`` of a matching line, else null. A malformed count is null.
        ``begin`` also holds the ``rule_id`` and the ``from_opener`` columns.
    ``inside``
        whether a block is open before the line: true for a closing line, false for an opening one
    ``opens``
        whether the line opens a block
    ``opener``, ``block_no``, ``closed``
        for the most recent block: its ``begin``, its number in the log and whether it ever closes
    ``earlier_issues``
        the log's last ``issues`` before the line
    """
    line_filter = patterns.has_rule_prefix(F.col("line"))
    if also is not None:
        line_filter |= also
    logs = chunk_logs(log_lines, chunk_lines, where=line_filter)
    lines = _track_state_within_chunks(logs.lines, from_opener)
    if logs.long_lines is None:
        lines = lines.withColumns(dict.fromkeys(_CHUNK_STATE_COLUMNS, F.lit(None)))
    else:
        chunk_state = _propagate_chunk_state(
            _track_state_within_chunks(logs.long_lines, from_opener)
        )
        # A hash join preserves the sort order required by the windows before and after it.
        lines = lines.join(chunk_state.hint("shuffle_hash"), CHUNK_KEYS, "left")

    window = chunk_lines_window()
    opens = F.col("opens")
    inside = _is_open(F.coalesce("starts_open", F.lit(False)))
    opener = F.coalesce(
        _last_non_null(F.when(opens, F.col("begin")), cumulative_frame(window)),
        "opener_before",
    )
    block_no = F.count_if(opens).over(cumulative_frame(window)) + F.coalesce(
        "blocks_before", F.lit(0)
    )
    earlier_issues = F.coalesce(
        _last_non_null("issues", preceding_frame(window)), "issues_before"
    )
    # A block is closed if any done line follows its opening line, so checking the last is enough.
    last_done = F.coalesce("last_done", F.max(_done_order()).over(whole(window)))
    return (
        lines.withColumns({"inside": inside, "opens": F.isnotnull("begin") & ~inside})
        .withColumns(
            {
                "opener": opener,
                "block_no": block_no,
                "earlier_issues": earlier_issues,
                "last_done": last_done,
            }
        )
        .withColumn("closed", F.expr("(last_done > opener.line_order) IS TRUE"))
        .drop("chunk", "copies", "flips", "anchor", *_CHUNK_STATE_COLUMNS)
    )


def in_block() -> Column:
    """Return true for tracked lines from a block's opening line through its closing line."""
    return F.col("inside") | F.col("opens")


def block_lines(log_lines: DataFrame, *, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Return every line within a block, with the block's number, rule and ``closed`` flag."""
    tracked = track_blocks(log_lines, also=F.lit(True), chunk_lines=chunk_lines)
    return tracked.filter(in_block()).select(
        "source_path", "line_order", "block_no", "opener.rule_id", "closed", "line"
    )


def find_unfinished_logs(
    log_lines: DataFrame, *, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Return the ``source_path`` of each log that ends inside a block."""
    tracked = track_blocks(log_lines, chunk_lines=chunk_lines)
    return tracked.filter(F.col("opens") & ~F.col("closed")).select("source_path")


def unfinished_blocks(
    log_lines: DataFrame, *, chunk_lines: int = CHUNK_LINES
) -> DataFrame:
    """Return each unclosed block's rule, number of lines after the begin line and last error."""
    line = F.col("line")
    with_errors = log_lines.withColumn("error", F.when(patterns.is_error(line), line))
    tracked = track_blocks(
        with_errors,
        also=F.lit(True),
        from_opener=["project_name"],
        chunk_lines=chunk_lines,
    )
    error_order = F.when(
        F.col("inside") & F.col("error").isNotNull(), F.col("line_order")
    )
    return (
        tracked.filter(in_block() & ~F.col("closed"))
        .groupBy(
            "source_path",
            "opener.project_name",
            "opener.rule_id",
            F.col("opener.line_order").alias("begin_line"),
        )
        .agg(
            F.count_if("inside").alias("lines_after"),
            F.max_by("error", error_order).alias("last_error"),
        )
    )


def _track_state_within_chunks(
    lines: DataFrame, from_opener: Sequence[str]
) -> DataFrame:
    """Parse, sort and deduplicate the lines, then track block state within each chunk."""

    def build_match_struct(digits_col: str, *extra_cols: Column | str) -> Column:
        count = patterns.parse_count(F.col(digits_col)).alias("count")
        return F.when(
            F.isnotnull(digits_col), F.struct("line_order", count, *extra_cols)
        )

    # Packing the fields into structs first keeps rows narrow through the shuffle and the windows.
    begin = build_match_struct(
        "entry_digits", F.col("begin_rule_id").alias("rule_id"), *from_opener
    )
    parsed = with_rule_fields(lines).withColumns(
        {"begin": begin, "issues": build_match_struct("issue_digits")}
    )
    window = chunk_lines_window()
    deduplicated = (
        parsed.withColumn("is_first", is_first_occurrence(window))
        .filter("is_first")
        .drop("is_first")
    )
    return _with_toggle_state(
        deduplicated, window, sets=F.isnotnull("begin"), clears=F.col("is_done")
    )


def _propagate_chunk_state(lines: DataFrame) -> DataFrame:
    """Compute the cross-chunk state (``_CHUNK_STATE_COLUMNS``) for each chunk of a long log."""

    def summarize_chunk(starts_open: bool) -> Column:
        inside = _is_open(F.lit(starts_open))
        opens = F.isnotnull("begin") & ~inside
        opened_count = F.count_if(opens)
        closed_count = F.count_if(F.col("is_done") & inside)
        return F.struct(
            (opened_count + int(starts_open) > closed_count).alias("ends_open"),
            opened_count.alias("blocks"),
            F.max(F.when(opens, F.col("begin"))).alias("opener"),
        )

    chunks = lines.groupBy(*CHUNK_KEYS).agg(
        summarize_chunk(starts_open=False).alias("if_idle"),
        summarize_chunk(starts_open=True).alias("if_open"),
        F.max("issues").alias("issues"),
        F.max(_done_order()).alias("last_done"),
    )
    window = log_chunks_window()
    chunks = _with_toggle_state(
        chunks,
        window,
        sets=F.col("if_idle.ends_open"),
        clears=~F.col("if_open.ends_open"),
    )
    starts_open = _is_open(F.lit(False))
    summary = F.when(starts_open, F.col("if_open")).otherwise(F.col("if_idle"))
    return chunks.select(
        *CHUNK_KEYS,
        starts_open.alias("starts_open"),
        F.sum(summary["blocks"]).over(preceding_frame(window)).alias("blocks_before"),
        _last_non_null(summary["opener"], preceding_frame(window)).alias(
            "opener_before"
        ),
        _last_non_null("issues", preceding_frame(window)).alias("issues_before"),
        F.max("last_done").over(whole(window)).alias("last_done"),
    )


def _with_toggle_state(
    df: DataFrame, window: WindowSpec, *, sets: Column, clears: Column
) -> DataFrame:
    """Add the columns :func:`_is_open` needs, for rows that set, clear or toggle a boolean state.

    A row toggles if it matches both ``sets`` and ``clears``. ``flips`` counts the earlier toggles.
    ``anchor`` is the state after the last row that matches only one, minus the toggles up to that
    row, so that adding ``flips`` counts only the later ones.
    """
    anchor = F.when(sets != clears, sets.cast("int") - F.col("flips"))
    with_flips = df.withColumn(
        "flips", F.count_if(sets & clears).over(preceding_frame(window))
    )
    return with_flips.withColumn(
        "anchor", _last_non_null(anchor, preceding_frame(window))
    )


def _is_open(starts_open: Column) -> Column:
    """Return whether a block is open before a row, given its window partition's initial state."""
    return (F.coalesce("anchor", starts_open.cast("int")) + F.col("flips")) % 2 == 1


def _done_order() -> Column:
    return F.when(F.col("is_done"), F.col("line_order"))


def _last_non_null(value: Column | str, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(window)
