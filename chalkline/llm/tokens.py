"""Tokenize full texts using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chalkline.llm.corpus import sanitized_text
from chalkline.llm.texts import (
    BATCH_BYTES,
    sizes_to_offsets,
    chunk_ranges,
    limit_arrow_batch_size,
    split_words,
)

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Arrow batches can slightly exceed their size limit; add headroom so each fits in one chunk.
_CHUNK_BYTES = BATCH_BYTES + 2**20
_REMEMBERED_BYTES = 16 * 2**20
_WORDS_PER_CALL = 200
_LATIN_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PLAIN_WORD = f"^({_LATIN_LETTERS})([.,;:!?#$%&*]*)$"
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition to ship to executors, versioned by content hash."""

    definition: str
    version: str

    @classmethod
    def load(
        cls, name: str = DEFAULT_VOCABULARY, directory: str | None = None
    ) -> Vocabulary:
        """Load a vocabulary file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        content = path.read_bytes()
        return cls(
            content.decode(), f"{path.stem}@{hashlib.sha256(content).hexdigest()[:8]}"
        )


class Encoder:
    """Per-task text encoder that applies no special tokens, padding or truncation.

    If the tokenizer ignores case and whitespace, splits off punctuation and uses an end-of-word
    suffix, each distinct word is encoded once and cached. Otherwise, texts are encoded whole.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = tokenizer = Tokenizer.from_str(vocabulary.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        probe_ids = [
            token for piece in ("ab", ".!", "cé", ",") for token in self._ids(piece)
        ]
        self._by_word = bool(suffix) and self._ids(" Ab.!\t\n\v\f\r  Cé, ") == probe_ids
        self._ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        if self._by_word:
            word_end_ids = [
                i
                for token, i in tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
            self._ends_word[word_end_ids] = True
        self._pieces = _WordCache()

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the slice, flattened token IDs and per-text token counts for each chunk."""
        for chunk in chunk_ranges(texts, _CHUNK_BYTES):
            if self._by_word:
                ids = _WordCache().ids_of(texts[chunk], self._encode_words)
            else:
                ids = self._encode_each(texts[chunk])
            pa.default_memory_pool().release_unused()
            yield chunk, ids.flatten().to_numpy(), ids.value_lengths().to_numpy().astype(
                np.int64
            )

    def release(self) -> None:
        """Clear the cache and free its memory, since the Python worker outlives this stage."""
        self._pieces = _WordCache()
        pa.default_memory_pool().release_unused()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids, texts.to_pylist()), _TOKEN_IDS_TYPE)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Normalize and encode words, so that ``Word,`` and ``word`` share a cache entry."""
        normalized = pc.ascii_lower(
            pc.replace_substring_regex(words, _PLAIN_WORD, r"\1 \2")
        )
        pieces = pc.if_else(
            pc.match_substring_regex(words, _PLAIN_WORD), normalized, words
        )
        return self._pieces.ids_of(pieces, self._encode_pieces)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces, batching alphabetic ones since each has a single end-of-word token."""
        is_alpha = pc.match_substring_regex(pieces, f"^{_LATIN_LETTERS}$")
        alpha_pieces = pieces.filter(is_alpha).to_pylist()
        ids = []
        for start in range(0, len(alpha_pieces), _WORDS_PER_CALL):
            ids += self._ids(" ".join(alpha_pieces[start : start + _WORDS_PER_CALL]))
        ids = np.array(ids, np.uint32)
        offsets = np.append(0, np.flatnonzero(self._ends_word[ids]) + 1).astype(
            np.int32
        )
        if len(offsets) != len(alpha_pieces) + 1:
            return self._encode_each(pieces)
        non_alpha_ids = self._encode_each(pieces.filter(pc.invert(is_alpha)))
        combined = pa.concat_arrays(
            [non_alpha_ids, pa.ListArray.from_arrays(offsets, ids)]
        )
        return combined.take(pc.sort_indices(pc.sort_indices(is_alpha)))


class _WordCache:
    """A cache of token IDs by word that resets when it exceeds a fixed size."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def ids_of(
        self, texts: pa.Array, encode_fn: Callable[[pa.Array], pa.Array]
    ) -> pa.ListArray:
        """Return the token IDs of each text, calling ``encode_fn`` for uncached words."""
        n_cached = len(self._words) * (
            self._words.nbytes + self._ids.nbytes <= _REMEMBERED_BYTES
        )
        words, text_indices = split_words(texts.cast(pa.string()))
        encoded = pc.dictionary_encode(
            pa.concat_arrays([self._words[:n_cached], words])
        )
        self._words = encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids[:n_cached], encode_fn(self._words[n_cached:])]
        )
        token_ids = self._ids.take(encoded.indices[n_cached:])
        offsets = token_ids.offsets.take(
            sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        )
        return pa.ListArray.from_arrays(offsets, token_ids.values)


def token_count(vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in the ``text`` column, or 0 if it is null or empty."""

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            yield pa.array(
                np.concatenate([counts for _, _, counts in encoder.encode(texts)])
            )
        encoder.release()

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(count_tokens, "bigint")(sanitized_text())
