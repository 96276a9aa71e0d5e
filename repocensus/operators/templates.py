"""Learning templates, such as ``entering module <*>``, from the lines that are not about rules.

The fixed words of a template are shared by all of its distinct messages, and each value of a
variable by only a few. So a word's *support* is the number of messages of the same level and length
that have it in the same place, and a message's *draft* blanks out the words with far less support
than its middling word. Messages with the same draft form a template, which keeps every word that
they all agree on. Counting distinct messages, not lines, keeps a common value from looking fixed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repocensus.distributed.skew import spread_join
from repocensus.functions import log_patterns as patterns
from repocensus.scratch import checkpoint_eagerly

WILDCARD = "<*>"
_MESSAGE_KEYS = ["log_level", "message"]
_DRAFT_KEYS = ["log_level", "draft"]


def mine_templates(log_lines: DataFrame, min_variants: int = 4) -> DataFrame:
    """Return one row per log level and template, with its counts, time range and an ``example``.

    Every non-null line that matches no rule pattern is assigned to exactly one template. A template
    with wildcards requires ``min_variants`` distinct messages, and at least half of its tokens must
    be constant. Any other message is its own template, so ``first_seen`` identifies new output.
    """
    occurrences = checkpoint_eagerly(_aggregate_message_occurrences(log_lines))
    messages = occurrences.select(*_MESSAGE_KEYS).distinct()
    return (
        spread_join(
            occurrences, _assign_templates(messages, min_variants), _MESSAGE_KEYS
        )
        .groupBy("log_level", "template")
        .agg(
            F.count_distinct("message").alias("variant_count"),
            F.sum("lines").alias("line_count"),
            F.count_distinct("project_name").alias("project_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("message").alias("example"),
        )
    )


def _aggregate_message_occurrences(log_lines: DataFrame) -> DataFrame:
    """Aggregate lines by message and project, stripping any prefix before the log level tag."""
    line = F.col("line")
    non_rule_lines = log_lines.filter(line.isNotNull() & ~patterns.is_rule_line(line))
    text = F.element_at(F.split(line, patterns.LEVEL_PATTERN, 2), -1)
    parsed_lines = non_rule_lines.select(
        "source_path",
        "line_order",
        "project_name",
        "logged_at",
        patterns.log_level(line).alias("log_level"),
        F.regexp_replace(patterns.normalize_message(text), r"\s+", " ").alias(
            "message"
        ),
    )
    return (
        parsed_lines.distinct()
        .groupBy(*_MESSAGE_KEYS, "project_name")
        .agg(
            F.count("*").alias("lines"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )


def _assign_templates(messages: DataFrame, min_variants: int) -> DataFrame:
    """Assign a ``template`` to each distinct message."""
    # Key tokens by a message hash to avoid duplicating a long message on every token row.
    messages = messages.withColumn(
        "message_id", F.md5(F.concat_ws(" ", *_MESSAGE_KEYS))
    )
    drafts = checkpoint_eagerly(
        messages.join(_build_draft_templates(messages, min_variants), "message_id")
    )
    templates = _refine_templates(drafts, min_variants)
    return spread_join(drafts, templates, _DRAFT_KEYS, "left").select(
        *_MESSAGE_KEYS, F.coalesce("template", "message").alias("template")
    )


def _build_draft_templates(messages: DataFrame, min_variants: int) -> DataFrame:
    """Return ``message_id, draft``, hashing each message after masking its low-support tokens."""
    with_length = messages.withColumn("length", F.size(F.split("message", " ")))
    tokens = checkpoint_eagerly(
        with_length.select("message_id", "log_level", "length", _explode_words())
    )
    token_keys = ["log_level", "length", "position", "word"]
    support_counts = tokens.groupBy(*token_keys).agg(F.count("*").alias("support"))
    sorted_tokens = F.sort_array(
        F.collect_list(F.struct("position", "word", "support"))
    )
    with_support = (
        spread_join(tokens, support_counts, token_keys)
        .groupBy("message_id")
        .agg(sorted_tokens.alias("words"))
    )
    median_support = F.sort_array("words.support")[(F.size("words") / 2).cast("int")]

    def mask_rare_token(token: Column, median: Column) -> Column:
        return F.when(token["support"] * min_variants <= median, WILDCARD).otherwise(
            token["word"]
        )

    masked_tokens = F.zip_with(
        "words", F.array_repeat(median_support, F.size("words")), mask_rare_token
    )
    return with_support.select(
        "message_id", F.md5(F.array_join(masked_tokens, " ")).alias("draft")
    )


def _refine_templates(drafts: DataFrame, min_variants: int) -> DataFrame:
    """Build a ``template`` per draft with enough messages, using wildcards where they differ."""
    template_token = F.when(F.min("word") == F.max("word"), F.min("word")).otherwise(
        WILDCARD
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("position", "agreed")))[
        "agreed"
    ]
    return (
        drafts.select(*_DRAFT_KEYS, _explode_words())
        .groupBy(*_DRAFT_KEYS, "position")
        .agg(template_token.alias("agreed"), F.count("*").alias("messages"))
        .filter(F.col("messages") >= min_variants)
        .groupBy(*_DRAFT_KEYS)
        .agg(F.array_join(sorted_tokens, " ").alias("template"))
    )


def _explode_words() -> Column:
    return F.posexplode(F.split("message", " ")).alias("position", "word")
