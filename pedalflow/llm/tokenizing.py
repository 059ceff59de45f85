"""Batch tokenization that produces the same ids as the wrapped tokenizer but encodes each distinct word only once."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pedalflow.llm.arrays import to_utf8_bytes, lengths_to_offsets, build_list_array

CACHED_WORDS = 1 << 20
WORDS_PER_CALL = 4096
WORDS_PER_PHRASE = 64


class BatchTokenizer:
    """Per-task wrapper around a `tokenizers` definition that caches the token ids of up to `CACHED_WORDS` words.

    Texts are split into words only for plain byte-level tokenizers, and only at boundaries where the tokenizer's
    own pre-tokenizer also splits. Any other tokenizer receives each text unsplit.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core, and each `tokenizers` thread would keep its own cache.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._splits_words = _is_plain_byte_level(config)
        self._token_bytes = _token_bytes(config) if self._splits_words else None
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets. No special tokens are added."""
        words, text_offsets = (
            _pre_tokenize(texts)
            if self._splits_words
            else (texts, np.arange(len(texts) + 1))
        )
        encoded = words.cast(pa.large_string()).dictionary_encode()
        ids = self._ids_of(encoded.dictionary).take(encoded.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[text_offsets].astype(
            np.int64
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > CACHED_WORDS:
            self._forget()
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        encode = self._encode_in_phrases if self._splits_words else self._encode
        new_ids = (
            encode(uncached.slice(start, WORDS_PER_CALL))
            for start in range(0, len(uncached), WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._words = pa.concat_arrays([self._words, uncached])
        return self._ids.take(cache_indices)

    def _encode_in_phrases(self, words: pa.Array) -> pa.ListArray:
        """Join words at guaranteed token boundaries to reduce tokenizer calls, then split the ids by byte length."""
        joinable = pc.match_substring_regex(words, "^ [!-~]").to_numpy(
            zero_copy_only=False
        )
        starts = np.flatnonzero(
            ~joinable | (np.arange(len(words)) % WORDS_PER_PHRASE == 0)
        )
        phrases = pc.binary_join(
            build_list_array(np.append(starts, len(words)), words),
            pa.scalar("", words.type),
        )
        ids = self._encode(phrases).flatten().to_numpy()
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        return build_list_array(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
            ids,
        )

    def _encode(self, words: pa.Array) -> pa.ListArray:
        ids = [
            enc.ids
            for enc in self._tokenizer.encode_batch_fast(
                words.to_pylist(), add_special_tokens=False
            )
        ]
        lengths = np.fromiter(map(len, ids), np.int64)
        return build_list_array(
            lengths_to_offsets(lengths),
            np.fromiter(chain.from_iterable(ids), np.uint32),
        )


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
            for token in definition.get("added_tokens", [])
        )
    )


def _token_bytes(definition: dict) -> np.ndarray:
    """Return each token's byte length, indexed by id. A byte-level vocabulary encodes each byte as one character."""
    lengths = {
        token_id: len(token) for token, token_id in definition["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode())
        for token in definition.get("added_tokens", [])
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed token boundaries; return the words and the index of each text's first word."""
    data = b"".join(to_utf8_bytes(texts))
    codes = np.frombuffer(data, np.uint8)
    is_visible = (codes > ord(" ")) & (codes <= ord("~"))
    is_letter = ((codes | 32) >= ord("a")) & ((codes | 32) <= ord("z"))
    is_space = codes == ord(" ")
    is_newline = codes == ord("\n")
    is_punct = (codes == ord(".")) | (codes == ord(","))

    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & (is_space | is_newline)[1:]) | (
        is_letter[:-1] & is_punct[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary[text_offsets] = True

    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(word_offsets, text_offsets)
