"""Format conversations for training, with the text spans that contribute to the loss."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repocensus.llm.columns import null_to_empty
from repocensus.llm.template_compiler import Template

TURNS_PER_PART = 256

TURN_TEMPLATE = """
{%- for message in messages -%}
    <turn>{{ message.role }}<text>
    {%- if message.role == trained_role -%}
        {% generation %}{{ message.content }}{% endgeneration %}
    {%- else -%}
        {{ message.content }}
    {%- endif -%}
    </turn>{{ "\\n" }}
{%- endfor -%}
"""

_TURN_PATTERN = re.compile(r"<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROWS_PER_BATCH = 256

_FORMATTED_SCHEMA = (
    "first_turn bigint, n_turns bigint, is_whole boolean, text string, "
    "loss_spans array<struct<start bigint, end bigint>>"
)
_AUDIT_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


class ChatFormat:
    """A chat template and its reserved control strings, which only the template may emit.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character
    of each control string. This leaves no control string intact, and :func:`unescape` reverses it.
    """

    def __init__(
        self,
        source: str,
        control_strings: Sequence[str],
        constants: Mapping[str, str | int | None] | None = None,
    ):
        if any(len(control) < 2 or "\\" in control for control in control_strings):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        self.template = Template(source, constants)
        patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in control_strings
        )
        self._needs_backslash = re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        """Escape backslashes and control strings in ``text`` for use in the template."""
        return self._needs_backslash.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Reverse :meth:`ChatFormat.escape`."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


TURN_FORMAT = ChatFormat(
    TURN_TEMPLATE, ["<turn>", "<text>", "</turn>"], {"trained_role": "assistant"}
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = TURN_FORMAT,
    *,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of ``conv_id, turn, role, text`` as conversations.

    Returns ``conv_id, first_turn, n_turns, is_whole, text, loss_spans``. The spans are the
    zero-based, half-open code point ranges that the template marks for generation. A conversation
    with turns in ``[0, turns_per_part)`` yields a single row. A longer one is rendered by several
    tasks; concatenating its rows in ``first_turn`` order gives the same text.

    Turns are sorted by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and an empty input yields no rows.
    """
    render = partial(_render_parts, chat_format=chat_format)
    return _map_partitions(_parts(turns, turns_per_part), render, _FORMATTED_SCHEMA)


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse conversations rendered in ``TURN_FORMAT`` and compute their counts and checksums.

    ``turns_sha256`` covers role, line feed, text and line feed of each of the ``n_turns``.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans. Hashing is
    order-dependent, so the parts of a long conversation are shuffled to one partition and streamed
    through one task. Single-row conversations are not shuffled.
    """
    unsplit = formatted.where("is_whole")
    parts = formatted.where("NOT is_whole")
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return _map_partitions(unsplit, _audit_parts, _AUDIT_SCHEMA).union(
        _map_partitions(sorted_parts, _audit_parts, _AUDIT_SCHEMA)
    )


def _parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Group turns into ``conv_id, first_turn, total, messages``, up to ``turns_per_part`` each."""
    bucket_index = F.floor(F.col("turn") / turns_per_part).alias("band")
    bucketed_turns = turns.select(
        F.struct("conv_id", bucket_index).alias("stretch"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    conversation_window = Window.partitionBy("stretch.conv_id")
    cumulative_window = conversation_window.orderBy(F.asc_nulls_last("stretch.band"))
    buckets = bucketed_turns.groupBy("stretch").count()
    buckets = buckets.select(
        "stretch",
        (F.sum("count").over(cumulative_window) - F.col("count")).alias("before"),
        F.sum("count").over(conversation_window).alias("total"),
    )
    position = (
        F.row_number().over(
            Window.partitionBy("stretch").orderBy("turn", "role", "text")
        )
        - 1
    )
    messages = F.sort_array(F.collect_list(F.struct("place", "role", "text")))
    first_turn = F.col("before") + F.col("first_place")
    return (
        bucketed_turns.withColumn("place", position)
        .withColumn("first_place", F.col("place") - F.col("place") % turns_per_part)
        .groupBy("stretch", "first_place")
        .agg(messages.alias("messages"))
        .join(buckets, "stretch")
        .select("stretch.conv_id", first_turn.alias("first_turn"), "total", "messages")
    )


def _map_partitions(df: DataFrame, transform, schema_ddl: str) -> DataFrame:
    """Apply a generator to each partition. It yields ``conv_id`` and the ``schema_ddl`` fields."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(schema_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(
            row
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        while output_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(transform_batches, schema)


def _render_parts(parts: Iterable[dict], chat_format: ChatFormat) -> Iterator[dict]:
    escape = chat_format.escape
    for part in parts:
        messages = [
            {"role": escape(m["role"]), "content": escape(m["text"])}
            for m in part["messages"]
        ]
        rendered = chat_format.template.render(
            messages, part["first_turn"], part["total"]
        )
        yield {
            "conv_id": part["conv_id"],
            "first_turn": part["first_turn"],
            "n_turns": len(messages),
            "is_whole": len(messages) == part["total"],
            "text": rendered.text,
            "loss_spans": rendered.spans,
        }


def _audit_parts(parts: Iterable[dict]) -> Iterator[dict]:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in conv_parts:
            formatted_chars += len(part["text"])
            for role, text in _TURN_PATTERN.findall(part["text"]):
                turns_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                loss_text = unescape(part["text"][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
        yield {
            "conv_id": conv_id,
            "n_turns": n_turns,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_chars": loss_chars,
            "loss_sha256": loss_hash.hexdigest(),
            "formatted_chars": formatted_chars,
        }
