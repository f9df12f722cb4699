"""Byte access and tokenization for Arrow text columns, without a Python object per word."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from streamtally.llm.kernels.arrays import lengths_to_offsets, slice_by_total_size

# Tables for `bytes.translate`. After translation, every word delimiter is whitespace.
IDENTITY_TABLE = bytes(range(256))
LOWERCASE_TABLE = IDENTITY_TABLE.lower()
LOWER_ALPHANUMERIC_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in LOWERCASE_TABLE
)

CHUNK_BYTES = 1 << 21


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    Attributes:
        vocabulary: The distinct words, as bytes.
        codes: Vocabulary indices of the words of all texts, in order.
        bounds: Start offset of each text in `codes`, followed by the end offset of the last text.
    """

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    bounds: np.ndarray

    def spellings(self) -> np.ndarray:
        """Return the vocabulary as an array of Python bytes objects."""
        return self.vocabulary.to_numpy(zero_copy_only=False)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self.spellings()), np.uint64)


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a column into slices of whole texts to keep intermediate arrays small."""
    return slice_by_total_size(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def iter_chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into chunks based on the byte size of `column`."""
    return (batch[chunk] for batch in batches for chunk in chunks(batch[column], limit))


def concatenate_texts(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating null as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split `data` into binary values, with `lengths` giving the number of elements in each."""
    offsets = pa.array(lengths_to_offsets(lengths) * data.itemsize).cast(pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def split_words(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes
) -> TokenizedTexts:
    """Tokenize texts by applying `translation_table` and splitting on ASCII whitespace."""
    data, offsets = concatenate_texts(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.tobytes().translate(translation_table)),
    ]
    word_lists = pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
    )
    encoded = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    bounds = word_lists.offsets.to_numpy()
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_idx = np.flatnonzero(codes == encoded.dictionary.index(b"").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_idx),
        bounds - empty_idx.searchsorted(bounds),
    )
