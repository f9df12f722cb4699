"""Run a tokenizer from the `tokenizers` library inside Spark tasks.

A tokenizer that discards whitespace encodes a text as the concatenation of its words' token ids.
Most words repeat, so each worker caches their ids and only calls the library on cache misses. This
is several times faster and produces the same ids. Other tokenizers encode each text in full.
"""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from streamtally.llm.common.sharing import share
from streamtally.llm.kernels.arrays import lengths_to_offsets, ranges
from streamtally.llm.kernels.texts import (
    IDENTITY_TABLE,
    to_binary_array,
    chunks,
    concatenate_texts,
    split_words,
)

# The tokenizer pipeline configuration under which each word is tokenized independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_END_OF_WORD_SUFFIX = "</w>"
_WORD_PRE_TOKENIZERS = [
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
]
# Matches UTF-8 words whose byte length this pipeline preserves: printable Latin-1, basic Cyrillic.
_PLAIN_WORD_PATTERN = (
    r"^([!-~]|\xC2[\xA1-\xBF]|[\xC3\xD0][\x80-\xBF]|\xD1[\x80-\x9F])+$"
)

_MAX_CACHE_BYTES = 1 << 26
_LIBRARY_BYTES = 1 << 12


class EncodedTexts(NamedTuple):
    """The concatenated token `ids` of several texts, and the offsets that delimit each text."""

    ids: np.ndarray
    bounds: np.ndarray


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a `TextEncoder` for a local tokenizer file, so workers do not need the file."""
    return share(spark, TextEncoder(Path(path).read_text(encoding="utf-8")))


class TextEncoder:
    """Encodes texts as token ids, without special tokens, truncation or padding."""

    def __init__(self, definition: str, memory_bytes: int = _MAX_CACHE_BYTES):
        if TaskContext.get():
            # Avoid oversubscription: Spark already runs one worker per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_by_word = _supports_per_word_encoding(json.loads(definition))
        self.id_limit = max(self._tokenizer.get_vocab().values()) + 1
        self._id_type = np.min_scalar_type(self.id_limit)
        self._memory_bytes = memory_bytes
        self._forget()

    def __reduce__(self) -> tuple:
        return type(self), (self._definition, self._memory_bytes)

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode an array of texts. Nulls are treated as empty and invalid UTF-8 as U+FFFD."""
        if not self._is_by_word:
            return self._ask_each(_as_bytes(texts))
        words = split_words(texts, IDENTITY_TABLE)
        pieces, word_offsets = _split_into_common_pieces(words.vocabulary)
        entries = self._entries(pieces.dictionary)[pieces.indices.to_numpy()]
        lengths = self._bounds[entries + 1] - self._bounds[entries]
        ids_per_word = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths)[word_offsets],
            self._ids[ranges(self._bounds[entries], lengths)],
        ).take(words.codes)
        text_offsets = ids_per_word.offsets.to_numpy()[words.bounds].astype(np.int64)
        return EncodedTexts(ids_per_word.flatten().to_numpy(), text_offsets)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, by id. Byte-level tokens use one character per byte."""
        lengths = np.zeros(self.id_limit, np.int32)
        for token, token_id in self._tokenizer.get_vocab().items():
            lengths[token_id] = len(token.removesuffix(_END_OF_WORD_SUFFIX))
        return lengths

    def _forget(self) -> None:
        self._words = pa.chunked_array([], pa.binary())
        self._ids, self._bounds = np.empty(0, self._id_type), np.zeros(1, np.int32)

    def _entries(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses first."""
        if self._words.nbytes + self._ids.nbytes > self._memory_bytes:
            self._forget()
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        hits = np.flatnonzero(vocab_indices >= 0)
        entries = np.full(len(vocabulary), -1)
        entries[vocab_indices[hits]] = hits
        misses = np.flatnonzero(entries < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(vocabulary.take(misses), _PLAIN_WORD_PATTERN)
        )
        for indices, encode_fn in (
            (misses[is_plain], self._ask_together),
            (misses[~is_plain], self._ask_each),
        ):
            if len(indices):
                entries[indices] = len(self._words) + np.arange(len(indices))
                self._learn(vocabulary.take(indices), encode_fn)
        return entries

    def _learn(
        self, words: pa.Array, encode_fn: Callable[[np.ndarray], EncodedTexts]
    ) -> None:
        word_bytes = _as_bytes(words)
        encodings = [
            encode_fn(word_bytes[chunk]) for chunk in chunks(words, _LIBRARY_BYTES)
        ]
        lengths = np.concatenate([np.diff(encoding.bounds) for encoding in encodings])
        self._words = pa.chunked_array([*self._words.chunks, words])
        self._bounds = np.concatenate(
            [self._bounds, len(self._ids) + lengths.cumsum(dtype=np.int32)]
        )
        self._ids = np.concatenate(
            [self._ids, *(encoding.ids for encoding in encodings)]
        )

    def _ask_together(self, words: np.ndarray) -> EncodedTexts:
        """Encode plain words in one call, recovering word boundaries from token byte lengths."""
        ids = self._ask(b" ".join(words))
        byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        return EncodedTexts(
            ids,
            byte_offsets.searchsorted(
                lengths_to_offsets(np.fromiter(map(len, words), int))
            ),
        )

    def _ask_each(self, texts: np.ndarray) -> EncodedTexts:
        ids_per_text = [self._ask(text) for text in texts]
        ids = np.concatenate([np.empty(0, self._id_type), *ids_per_text])
        return EncodedTexts(
            ids, lengths_to_offsets([len(text_ids) for text_ids in ids_per_text])
        )

    def _ask(self, text: bytes) -> np.ndarray:
        texts = [text.decode(errors="replace")]
        [encoding] = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, self._id_type)


def _split_into_common_pieces(words: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Normalize and split words into fewer distinct pieces that encode to the same token ids.

    Returns the dictionary-encoded pieces and each word's offset into them. A trailing comma or
    period after a letter becomes its own piece. The first letter is lowercased unless a combining
    mark may follow, because uppercase and lowercase letters compose differently.
    """
    data, offsets = concatenate_texts(words)
    is_long = np.diff(offsets) > 1
    data = data.copy()
    first = offsets[:-1][is_long]
    last = offsets[1:][is_long] - 1
    characters = data.view("S1")
    data[
        first[np.strings.isupper(characters[first]) & (data[first + 1] < 0xCC)]
    ] |= 0x20
    punct_offsets = last[
        np.isin(data[last], list(b".,")) & np.strings.isalpha(characters[last - 1])
    ]
    piece_offsets = np.sort(np.concatenate([offsets, punct_offsets]))
    word_offsets = np.arange(len(offsets)) + punct_offsets.searchsorted(offsets)
    return (
        to_binary_array(data, np.diff(piece_offsets)).dictionary_encode(),
        word_offsets,
    )


def _as_bytes(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def _supports_per_word_encoding(definition: dict) -> bool:
    model = definition["model"]
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        (definition.get("normalizer") or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition.get("pre_tokenizer") or {}).get("pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and model.get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
        and not (model.get("dropout") or model.get("continuing_subword_prefix"))
        and all(
            {byte, byte + _END_OF_WORD_SUFFIX} <= model["vocab"].keys()
            for byte in ByteLevel.alphabet()
        )
        and all(re.fullmatch("<[!-~]*>", token) for token in added_tokens)
    )
