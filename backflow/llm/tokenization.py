"""Tokenization on Spark executors, using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

_BYTES_AT_ONCE = 2 << 20
_WORDS_PER_BATCH = 1000
_MAX_KNOWN_WORDS = 800_000
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# A varied sample of words and separators, used to probe how a tokenizer handles whitespace.
_PROBE_WORDS = (
    "a",
    "The",
    "of",
    "'s",
    "it'",
    "7",
    "42",
    ".",
    "?!",
    "é",
    "\u0301",
    "ΑΣ",
    "語",
)
_PROBE_SEPARATORS = (" ", "\t", "\n", "\v", "\f", "\r", "  ", " \n ")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


@dataclass(frozen=True)
class DistributedTokenizer:
    """A broadcast tokenizer that does not add special tokens, pad or truncate.

    Each worker process has its own copy of ``shared``, which holds a bounded cache of encoded
    words that is reused across tasks.
    """

    shared: Broadcast
    words_are_independent: bool
    longest_special_token: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DistributedTokenizer:
        """Load a tokenizer on the driver and broadcast it, so executors do not need the file."""
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        cache = {
            "words": pa.array([], pa.string()),
            "ids": pa.array([], _TOKEN_IDS_TYPE),
        }
        return cls(
            spark.sparkContext.broadcast(SimpleNamespace(tokenizer=tokenizer, **cache)),
            all(token.split() == [token] for token in special_tokens)
            and _splits_on_whitespace(tokenizer),
            max(map(len, special_tokens), default=0),
        )

    def with_offsets(self, text: str) -> Encoding:
        """Encode a single text, including each token's character offsets and word index."""
        return self.shared.value.tokenizer.encode(text, add_special_tokens=False)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Encode non-null texts into token ids in size-bounded batches, preserving their order."""
        sizes = pc.binary_length(texts).to_numpy()
        batch_ids = (np.cumsum(sizes) - sizes) // _BYTES_AT_ONCE
        _, starts, counts = np.unique(batch_ids, return_index=True, return_counts=True)
        batches = [texts.slice(start, count) for start, count in zip(starts, counts)]
        if self.words_are_independent:
            return self._by_word(batches)
        return map(self._by_text, batches)

    def _by_text(self, texts: pa.Array) -> pa.ListArray:
        ids = [
            np.array(self.with_offsets(text.as_py()).ids, np.uint32) for text in texts
        ]
        return pa.array(ids, _TOKEN_IDS_TYPE)

    def _by_word(self, batches: list[pa.Array]) -> Iterator[pa.ListArray]:
        """Encode each distinct word once, which avoids tokenizing over 90% of the words."""
        splits = map(pc.ascii_split_whitespace, batches)
        dict_encoded = [
            (split.offsets, split.values.dictionary_encode()) for split in splits
        ]
        indices, token_ids_by_word = self._look_up(
            [words.dictionary for _, words in dict_encoded]
        )
        for word_offsets, words in dict_encoded:
            ids = token_ids_by_word.take(indices.take(words.indices))
            yield pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)
            indices = indices[len(words.dictionary) :]

    def _look_up(self, word_arrays: list[pa.Array]) -> tuple[pa.Array, pa.ListArray]:
        """Look up words in the cache, encoding any misses.

        Returns an index for each input word, in order, and the token id lists they refer to.
        """
        cache = self.shared.value
        word_arrays = [cache.words, *(words.cast(pa.string()) for words in word_arrays)]
        dict_encoded = pa.concat_arrays(word_arrays).dictionary_encode()
        num_cached = len(cache.words)
        pa.default_memory_pool().release_unused()
        new_ids = [
            self._words(
                dict_encoded.dictionary.slice(start, _WORDS_PER_BATCH).to_pylist()
            )
            for start in range(
                num_cached, len(dict_encoded.dictionary), _WORDS_PER_BATCH
            )
        ]
        ids = pa.concat_arrays([cache.ids, *new_ids])
        cache.words, cache.ids = (
            dict_encoded.dictionary[:_MAX_KNOWN_WORDS],
            ids[:_MAX_KNOWN_WORDS],
        )
        return dict_encoded.indices[num_cached:], ids

    def _words(self, words: list[str]) -> pa.ListArray:
        tokenizer = self.shared.value.tokenizer
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))


def _splits_on_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether ASCII whitespace is only a separator and words are encoded independently."""

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    return tokenizer.pre_tokenizer is not None and all(
        encode(sep + left + sep + right + sep) == encode(left) + encode(right)
        for left, sep, right in product(_PROBE_WORDS, _PROBE_SEPARATORS, _PROBE_WORDS)
    )
