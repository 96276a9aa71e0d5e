"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from repocensus.llm.tables import SCHEMAS

TEXT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row document node root leader key line position dropped n_lines signals kept quality pattern "
    "size draw copies item bin group offset folder origin score stretch place task _salt"
).split()

_FUNCTION_WORDS = ["the", "of", "and", "to", "in", "is", "that", "with"]
_SYLLABLES = ["ba", "ko", "mi", "tu", "len", "sor", "vé", "dra"]


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or the name of a corpus table."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    )


def read_parquet_rows(data_dir, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_prose(seed: int, num_sentences: int = 10) -> str:
    """Generate ten-word sentences that resemble natural language, without repeated phrases."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        return (
            "".join(rng.choices(_SYLLABLES, k=3))
            if position % 3
            else rng.choice(_FUNCTION_WORDS)
        )

    return " ".join(
        " ".join(map(generate_word, range(10))).capitalize() + "."
        for _ in range(num_sentences)
    )


def replace_words(text: str, num_replacements: int, seed: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split()
    for position in rng.sample(range(len(tokens)), num_replacements):
        tokens[position] = f"new{rng.random()}"
    return " ".join(tokens)


def brute_force_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, by pairwise comparison."""
    component_ids, unvisited = {}, set(nodes)
    for root in sorted(nodes):
        queue = [root] if root in unvisited else []
        unvisited.discard(root)
        for node in queue:
            component_ids[node] = root
            neighbours = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbours
            queue += neighbours
    return component_ids
