"""Batch encoding of texts to token ids, using a ``tokenizers`` file.

The library spends most of its time on normalisation and pre-tokenization, which it repeats for
every occurrence of a word. If a tokenizer is known never to cross whitespace boundaries, encoding
each distinct word once produces the same ids several times faster.
"""

import json
import string
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from repocensus.llm.arrays import sizes_to_offsets

Encoder = Callable[[pa.Array], pa.ListArray]

MAX_CACHED_WORDS = 1_000_000

_WORDS_PER_CALL = 1024
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Config of a lowercasing word-level BPE tokenizer, for which per-word encoding is exact.
_WORD_BPE_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}

# This tokenizer only lowercases Latin-1 letters, and always splits them from this punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '!"#$%&()*,.:;?'
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
_STEM_PATTERN = f"^[{''.join(filter(str.islower, _LETTERS))}]+$"


def make_encoder_factory(tokenizer_json: str) -> Callable[[], Encoder]:
    """Return a factory that each task calls to build an encoder from ``tokenizer_json``.

    The encoder maps non-null texts to token ids. It adds no special tokens, and truncation and
    padding are disabled.
    """
    config = json.loads(tokenizer_json)
    added_tokens = [token["content"] for token in config.get("added_tokens", [])]
    can_encode_by_word = (
        all(config.get(name) == value for name, value in _WORD_BPE_CONFIG.items())
        and not config["model"].get("dropout")
        and all("<" in token and token.split() == [token] for token in added_tokens)
    )
    return partial(_WordEncoder if can_encode_by_word else _TextEncoder, tokenizer_json)


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _TextEncoder:
    def __init__(self, tokenizer_json: str):
        self.tokenizer = _load_tokenizer(tokenizer_json)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self.tokenizer.encode, add_special_tokens=False)
        return pa.array(
            [np.array(encode(text).ids, np.uint32) for text in texts.to_pylist()],
            _TOKEN_IDS_TYPE,
        )


class _WordEncoder:
    def __init__(self, tokenizer_json: str):
        self.tokenizer = _load_tokenizer(tokenizer_json)
        self.merges_only = Tokenizer(self.tokenizer.model)
        self.merges_only.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self.known = pa.array([], pa.string())
        self.known_ids = pa.array([], _TOKEN_IDS_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return _concat_lists(ids, words.offsets)

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, splitting ``Word,`` into ``word`` and ``,`` so variants share the cache."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), words
        )
        punctuation = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), "")
        parts = pa.concat_arrays([stems, punctuation]).dictionary_encode()
        interleaved_indices = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        ids = self._look_up(parts.dictionary).take(interleaved_indices)
        return _concat_lists(ids, np.arange(0, len(ids) + 1, 2))

    def _look_up(self, parts: pa.Array) -> pa.ListArray:
        """Return ids for distinct ``parts``, caching the first seen, which tend to be common."""
        indices = pc.index_in(parts, self.known).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(indices < 0)
        is_stem = pc.match_substring_regex(parts.take(misses), _STEM_PATTERN).to_numpy(
            zero_copy_only=False
        )
        known, known_ids = self.known, self.known_ids
        for tokenizer, subset in (self.merges_only, misses[is_stem]), (
            self.tokenizer,
            misses[~is_stem],
        ):
            indices[subset] = len(known) + np.arange(len(subset))
            known = pa.concat_arrays([known, parts.take(subset)])
            known_ids = pa.concat_arrays(
                [known_ids, *_encode_words(tokenizer, parts.take(subset))]
            )
        self.known, self.known_ids = (
            known[:MAX_CACHED_WORDS],
            known_ids[:MAX_CACHED_WORDS],
        )
        return known_ids.take(indices)


def _encode_words(tokenizer: Tokenizer, words: pa.Array):
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL].to_pylist()
        encoded = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
        yield pa.ListArray.from_arrays(
            sizes_to_offsets(counts), pa.array(encoded.ids, pa.uint32())
        )


def _concat_lists(lists: pa.ListArray, group_offsets) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)
