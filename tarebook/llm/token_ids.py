"""Byte-level BPE tokenization with a word cache, so each distinct word is encoded only once per task."""

import json
import os
from collections.abc import Sequence
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tarebook.llm import arrays
from tarebook.llm.texts import to_utf8_bytes, with_text_metrics

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 500
_BREAKS, _STOPS = b" \n", b".,"


def with_token_ids(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add an ``ids`` column that exactly matches ``tokenizers`` on each full text, with no special tokens added.

    Ids are packed into one binary value as little-endian 32-bit integers. Null text is treated as empty.
    """
    encoder = _WordEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    return with_text_metrics(docs, encoder.encode, "ids binary", to_utf8_bytes("text"))


def _byte_membership_table(byte_values: Sequence[int]) -> bytes:
    return bytes(byte in byte_values for byte in range(256))


def _splits_at_words(settings: dict) -> bool:
    """Return whether the tokenizer splits its input with the standard byte-level regex and no preprocessing."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    return (
        settings["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("ByteLevel", True)
        and not pre_tokenizer["add_prefix_space"]
        and not (
            settings["model"].get("continuing_subword_prefix")
            or settings["model"].get("end_of_word_suffix")
        )
        and not any(
            set(token["content"].encode()) & set(_BREAKS + _STOPS)
            or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
            for token in settings["added_tokens"]
        )
    )


class _WordEncoder:
    """Splits texts into words at guaranteed token boundaries and caches each word's token ids."""

    def __init__(self, settings: str) -> None:
        self._settings = settings
        self._by_words = _splits_at_words(json.loads(settings))
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._settings)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return lengths

    def encode(self, texts: list[bytes]) -> dict[str, Sequence]:
        if not self._by_words:
            encodings = (
                self._tokenizer.encode(text.decode(), add_special_tokens=False)
                for text in texts
            )
            return {
                "ids": [
                    np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings
                ]
            }
        joined = b"".join(texts)
        text_offsets = arrays.lengths_to_offsets([len(text) for text in texts])
        split_offsets = self._cuts(joined, text_offsets)
        words = arrays.to_binary(
            np.frombuffer(joined, np.uint8), split_offsets
        ).dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        ids, word_offsets = arrays.from_binary(
            self._ids.take(cache_indices.take(words.indices))
        )
        return {
            "ids": arrays.to_binary(
                ids, word_offsets[np.searchsorted(split_offsets, text_offsets)]
            )
        }

    @staticmethod
    def _cuts(joined: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of guaranteed token boundaries.

        No token spans from a visible character into a space or newline, or from a letter into a period or comma.
        """

        def match_any(byte_values: Sequence[int]) -> np.ndarray:
            return np.frombuffer(
                joined.translate(_byte_membership_table(byte_values)), np.bool_
            )

        # These lead bytes start the two-byte characters from U+00C0 onward, none of which is whitespace.
        is_visible = match_any(range(0x21, 0x7F)) | np.roll(
            match_any(range(0xC3, 0xE0)), 1
        )
        is_letter = match_any(range(ord("a"), ord("z") + 1))
        is_boundary = np.zeros(len(joined) + 1, np.bool_)
        is_boundary[1:-1] = (
            is_visible[:-1] & match_any(_BREAKS)[1:]
            | is_letter[:-1] & match_any(_STOPS)[1:]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _remember(self, words: pa.Array) -> pa.Array:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if len(self._words) > _WORD_CACHE_SIZE:
            # Keep the earliest entries, which tend to be the most frequent words.
            self._words, self._ids = (
                self._words[: _WORD_CACHE_SIZE // 2],
                self._ids[: _WORD_CACHE_SIZE // 2],
            )
        word_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        id_batches = [np.empty(0, ID_TYPE)]
        for batch in batched(
            new_words.cast(pa.string()).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        ):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, ID_TYPE))
        ids = np.concatenate(id_batches)
        # Byte-level tokens cover each word exactly, so token lengths determine where each word's ids start.
        id_offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]),
            arrays.from_binary(new_words)[1],
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, arrays.to_binary(ids, id_offsets)])
        return pa.array(cache_indices)
