"""Pipeline that turns raw documents into packed token sequences.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the
cluster's shared directory, so losing an executor only reruns tasks of the current stage. Every
stage handles null and duplicate ids, arbitrary extra columns, and empty input.
"""

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repocensus import storage
from repocensus.llm.line_dedup import drop_common_lines
from repocensus.llm.packing import assemble_sequences, pack_pieces
from repocensus.llm.quality import assess_quality
from repocensus.llm.queries import (
    SEQUENCE_TOKENS,
    mix_by_word_count,
    build_training_pieces,
)
from repocensus.llm.simhash import drop_near_duplicates
from repocensus.llm.tables import read_corpus_table
from repocensus.scratch import scratch_folders, staged
from repocensus.session import build_session
from repocensus.sinks.commits import CommitFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return assess_quality(docs).kept()


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``.

    No rows are dropped. Null text becomes an empty string.
    """
    cleaned_df = drop_common_lines(docs, counts=False)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping one row with the smallest id.

    Texts with no words form a single group.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights.

    Each row appears 0 to 3 times with its original id. Empty texts are dropped.
    """
    return mix_by_word_count(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the pieces into sequences.

    Null text yields only the end token.
    """
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir``.

    Returns one row per piece, with its token ``ids``, ``sequence_id`` and ``offset``. Intermediate
    tables are deleted once a stage's result is materialized, so the shared directory never holds
    more data than one stage needs.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dirs = []
    for _, stage in STAGES:
        with scratch_folders() as temp_dirs:
            result_df = stage(spark, docs, sf_dir)
        with scratch_folders() as current_dirs:
            docs = staged(result_df, bulky=True)
        for folder in previous_dirs + temp_dirs:
            folder.remove()
        previous_dirs = current_dirs
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but commit and retain each stage's result in ``work_dir``.

    After an interruption, resumes from the last completed stage. Rejects a ``work_dir`` that was
    initialized for a different input directory.
    """
    commit_folder = CommitFolder(spark, work_dir)
    commit_folder.hold_to(
        {
            "input": hashlib.sha1(
                storage.qualify_path(spark, sf_dir).encode()
            ).hexdigest()
        }
    )
    completed = commit_folder.commits()
    docs = read_corpus_table(spark, sf_dir, "documents")
    if completed:
        last_stage_name, _ = STAGES[len(completed) - 1]
        docs = spark.read.parquet(completed[-1].path(last_stage_name))
    for name, stage in STAGES[len(completed) :]:
        with scratch_folders() as temp_dirs, commit_folder.commit() as commit:
            docs = staged(
                stage(spark, docs, sf_dir), bulky=True, path=commit.path(name)
            )
        for folder in temp_dirs:
            folder.remove()
    return docs


def main() -> None:
    """Run the pipeline and write one Parquet row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="where the sequences go; must be new")
    parser.add_argument(
        "--work-dir", help="keeps each stage's result, to go on from after a stop"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    storage.require_paths_absent(spark, args.output)
    if args.work_dir:
        packed_df = run_resumable(spark, args.data_dir, args.work_dir)
    else:
        packed_df = run(spark, args.data_dir)
    assemble_sequences(packed_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
