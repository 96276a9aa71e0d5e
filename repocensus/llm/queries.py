"""Named queries that run the corpus operators on a data directory with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repocensus.llm import warc
from repocensus.llm.columns import word_count
from repocensus.llm.html_extraction import extract_main_text
from repocensus.llm.line_dedup import drop_common_lines
from repocensus.llm.minhash import near_duplicate_classes
from repocensus.llm.mixing import MixResult, mix_sources, cycle_weights
from repocensus.llm.packing import pack_pieces
from repocensus.llm.pieces import tokenize_into_pieces
from repocensus.llm.quality import assess_quality
from repocensus.llm.simhash import simhash_components
from repocensus.llm.tables import read_corpus_table
from repocensus.scratch import create_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

COMMON_LINE_REMOVAL_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
),
common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (
    SELECT keyed.*, coalesce(doc_id <> keeper, false) AS dropped
    FROM keyed LEFT JOIN common USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def mix_by_word_count(documents: DataFrame) -> MixResult:
    """Mix sources to the input's total word count, assigning ``SOURCE_WEIGHTS`` round-robin."""
    weights = cycle_weights(*SOURCE_WEIGHTS)
    return mix_sources(
        documents, weights, sources=F.array("source"), size=word_count("text")
    )


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``documents`` into pieces of at most ``SEQUENCE_TOKENS``, each with a checksum.

    ``tokenizer_dir`` must contain ``TOKENIZER_FILE`` and defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, max_tokens=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    mix = mix_by_word_count(read_corpus_table(spark, data_dir, "documents"))
    targets = F.broadcast(mix.sources.withColumn("sources", F.array("source")))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    with_targets = mix.choices().join(targets, "sources")
    return with_targets.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, filter results and probability of being good."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scores = assess_quality(documents, carry_text=False).scores()
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scores.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts and a digest of the cleaned text."""
    cleaned = drop_common_lines(read_corpus_table(spark, data_dir, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    components = simhash_components(read_corpus_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of ``SEQUENCE_TOKENS`` and return each piece's placement."""
    pieces = build_training_pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def minhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first in its MinHash cluster, at a shingle similarity of 0.8."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding navigation, ads and comments."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to indexed WARC files with deduplicated payloads, then read the records back."""
    output = output or create_scratch_path(spark, "archives")
    pages = read_corpus_table(spark, data_dir, "pages")
    catalog = warc.write_archives(pages, create_scratch_path(spark, "crawl"))
    report = warc.normalise_archives(
        catalog, output, revisits=warc.find_revisits(catalog)
    )
    if failure := report.dropna(subset="error").first():
        raise OSError(f"{failure.source} cannot be read back: {failure.error}")
    records = warc.read_records(warc.read_index(spark, output))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
