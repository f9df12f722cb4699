"""Static range asymmetric numeral systems (rANS; Duda, 2013) with interleaved lanes (Giesen, 2014).

A block's symbols are assigned round-robin to lanes that share one stream of 32-bit words, so each
vectorized step codes one symbol per lane. The lane states and stream offset are checkpointed every
`CHECKPOINT_STEPS` steps, and decoding can start from any checkpoint.
"""

import zlib
from functools import cached_property
from typing import NamedTuple, Self

import numpy as np

from streamtally.llm.kernels.arrays import lengths_to_offsets

PRECISION_BITS = 20
CHECKPOINT_STEPS = 512

_MAX_LANES = 1024
_STATE_LOWER_BOUND = 1 << 31
_STATE, _WORD = np.dtype("<i8"), np.dtype("<u4")


class CorruptBlockError(ValueError):
    """Raised when a block's bytes or frequency table differ from those it was written with."""


class Block(NamedTuple):
    """Coded symbols that need nothing but the frequency table to be decoded.

    Attributes:
        n_symbols, lanes: How many symbols there are, and over how many lanes they were dealt.
        checkpoints: Per checkpoint, the words before it and each lane's state, as 64-bit integers.
        words: The stream of 32-bit words. All integers are little-endian.
        checksum: The CRC-32 of the checkpoints followed by the words.
    """

    n_symbols: int
    lanes: int
    checkpoints: bytes
    words: bytes
    checksum: int


class FrequencyTable:
    """Symbol frequencies quantized to a total of 2 ** `PRECISION_BITS` slots."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = np.asarray(frequencies, np.int64)
        if self.frequencies.sum() != 1 << PRECISION_BITS:
            raise CorruptBlockError("the frequencies do not fill the range")
        self._starts = lengths_to_offsets(self.frequencies)

    @classmethod
    def of_counts(cls, counts: np.ndarray) -> Self:
        """Build a table by normalizing counts, giving each observed symbol at least one slot."""
        counts = counts if counts.any() else np.ones(1, np.int64)
        free_slots = (1 << PRECISION_BITS) - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(f"more than {1 << PRECISION_BITS} different symbols")
        frequencies = (counts / counts.sum() * free_slots).astype(np.int64) + (
            counts > 0
        )
        frequencies[counts.argmax()] += (1 << PRECISION_BITS) - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def _symbol_at(self) -> np.ndarray:
        symbols = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return symbols.repeat(self.frequencies)

    def encode(self, symbols: np.ndarray) -> Block:
        """Encode symbols in reverse so that they decode in their original order."""
        if not (self.frequencies > 0)[symbols].all():
            raise ValueError("a symbol has no slot in the frequency table")
        lanes = min(_MAX_LANES, len(symbols) // CHECKPOINT_STEPS + 1)
        states = np.full(lanes, _STATE_LOWER_BOUND)
        emitted = [np.empty(0, _WORD)]
        word_count = 0
        checkpoints = []
        for step in reversed(range(-(-len(symbols) // lanes))):
            step_symbols = symbols[step * lanes : (step + 1) * lanes].astype(np.intp)
            frequency = self.frequencies.take(step_symbols)
            state = states[: len(step_symbols)]
            renorm_lanes = (state >> (63 - PRECISION_BITS) >= frequency).nonzero()[0]
            emitted.append(state[renorm_lanes].astype(_WORD))
            word_count += len(renorm_lanes)
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            np.add(
                quotient << PRECISION_BITS,
                remainder + self._starts.take(step_symbols),
                out=state,
            )
            if step % CHECKPOINT_STEPS == 0:
                checkpoints.append(np.append(word_count, states))
        checkpoint_table = np.array(checkpoints[::-1], _STATE).reshape(-1, lanes + 1)
        checkpoint_table[:, 0] = word_count - checkpoint_table[:, 0]
        header = checkpoint_table.tobytes()
        words = np.concatenate(emitted[::-1]).tobytes()
        return Block(
            len(symbols), lanes, header, words, zlib.crc32(words, zlib.crc32(header))
        )

    def decode(
        self, block: Block, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the symbols in [`start`, `end`), decoding only between the enclosing checkpoints."""
        if zlib.crc32(block.words, zlib.crc32(block.checkpoints)) != block.checksum:
            raise CorruptBlockError("the block does not match its checksum")
        end = block.n_symbols if end is None else min(end, block.n_symbols)
        interval = CHECKPOINT_STEPS * block.lanes
        segments = [
            self._stretch(block, idx)
            for idx in range(start // interval, -(-end // interval))
        ]
        base_offset = start - start % interval
        return np.concatenate([np.empty(0, _WORD), *segments])[
            start - base_offset : end - base_offset
        ]

    def _stretch(self, block: Block, checkpoint_idx: int) -> np.ndarray:
        """Decode from one checkpoint to the next and verify the resulting lane states."""
        checkpoints = np.frombuffer(block.checkpoints, _STATE).reshape(
            -1, block.lanes + 1
        )
        words = np.frombuffer(block.words, _WORD)
        interval = CHECKPOINT_STEPS * block.lanes
        offset = int(checkpoints[checkpoint_idx, 0])
        states = checkpoints[checkpoint_idx, 1:].copy()
        symbols = np.empty(
            min(interval, block.n_symbols - checkpoint_idx * interval), _WORD
        )
        for start in range(0, len(symbols), block.lanes):
            state = states[: len(symbols) - start]
            slots = state & ((1 << PRECISION_BITS) - 1)
            symbols[start : start + block.lanes] = step_symbols = self._symbol_at.take(
                slots
            ).astype(np.intp)
            slots -= self._starts.take(step_symbols)
            np.add(
                self.frequencies.take(step_symbols) * (state >> PRECISION_BITS),
                slots,
                out=state,
            )
            renorm_lanes = (state < _STATE_LOWER_BOUND).nonzero()[0]
            if offset + len(renorm_lanes) > len(words):
                break
            state[renorm_lanes] = (
                state[renorm_lanes] << 32 | words[offset : offset + len(renorm_lanes)]
            )
            offset += len(renorm_lanes)
        expected = (
            checkpoints[checkpoint_idx + 1, 1:]
            if checkpoint_idx + 1 < len(checkpoints)
            else _STATE_LOWER_BOUND
        )
        if (states != expected).any():
            raise CorruptBlockError(
                "the block was not written with this frequency table"
            )
        return symbols
