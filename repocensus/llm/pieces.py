"""Tokenize documents and split them into pieces that fit in a training sequence."""

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from repocensus.llm.arrays import (
    positions_within_segments,
    sizes_to_offsets,
    slice_texts_by_bytes,
)
from repocensus.llm.columns import null_to_empty
from repocensus.llm.encoding import Encoder, make_encoder_factory

TOKEN_ID_DTYPE = np.dtype("<u4")

_BYTES_PER_BATCH = 4 << 20


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, *, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each row's full ``text`` and return ``doc_id, piece, start, length, ids``.

    Each document is encoded as its token ids followed by ``end_id``. Documents longer than
    ``max_tokens`` are split into pieces of that length; the last may be shorter. ``piece`` is a
    zero-based index, ``start`` is the piece's token offset within the document, and ``ids`` holds
    little-endian unsigned 32-bit integers.

    Null or empty text encodes to just ``end_id``. Rows are processed independently, even with null
    or duplicate ids, and other columns are ignored. ``tokenizer_file`` is read on the driver and
    shipped with the tasks, so executors need the ``tokenizers`` package but not the file.
    """
    make_encoder = make_encoder_factory(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = documents.select("doc_id", null_to_empty("text").alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        partial(
            _tokenize_batches,
            make_encoder=make_encoder,
            max_tokens=max_tokens,
            end_id=end_id,
        ),
        f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary",
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    make_encoder: Callable[[], Encoder],
    max_tokens: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    encode = None
    for batch in batches:
        encode = encode or make_encoder()
        for row_slice in slice_texts_by_bytes(batch["text"], _BYTES_PER_BATCH):
            yield _split_into_pieces(
                batch["doc_id"][row_slice],
                encode(batch["text"][row_slice]),
                max_tokens,
                end_id,
            )
            # Arrow's pool retains freed memory. Release it, as the worker shares RAM with the JVM.
            pa.default_memory_pool().release_unused()


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, max_tokens: int, end_id: int
) -> pa.RecordBatch:
    token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
    token_ids = np.insert(
        encoded.flatten().to_numpy(), token_counts.cumsum(), end_id
    ).astype(TOKEN_ID_DTYPE)
    pieces_per_document = token_counts // max_tokens + 1
    doc_indices = np.repeat(np.arange(len(token_counts)), pieces_per_document)
    piece_indices = positions_within_segments(pieces_per_document)
    starts = piece_indices * max_tokens
    lengths = np.minimum(token_counts[doc_indices] + 1 - starts, max_tokens)
    byte_offsets = (sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_indices), buffers),
        }
    )
