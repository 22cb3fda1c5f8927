"""Static rANS (range asymmetric numeral systems) entropy coding, vectorised over independent blocks.

Within a block, symbol ``i`` belongs to lane ``i % LANES``. Each lane has a 64-bit state, and all lanes of a block share
one stream of 32-bit words. Each encoded block starts with its lane states, so it can be decoded using only the
frequency table. Each NumPy step advances every lane of every block.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

LANES = 64
SCALE_BITS = 20

_TOTAL_FREQUENCY = 1 << SCALE_BITS
_WORD_BITS = 32
# States stay in [2**31, 2**63).
_STATE_LOWER_BOUND_BITS = 31
_STATE_LOWER_BOUND = 1 << _STATE_LOWER_BOUND_BITS


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to frequencies that sum to ``2**SCALE_BITS``, with at least 1 for each observed symbol."""
    n_observed = np.count_nonzero(counts)
    if n_observed > _TOTAL_FREQUENCY:
        raise ValueError(f"A frequency table holds at most {_TOTAL_FREQUENCY} symbols")
    frequencies = counts * (_TOTAL_FREQUENCY - n_observed) // counts.sum() + (
        counts > 0
    )
    frequencies[counts.argmax()] += _TOTAL_FREQUENCY - frequencies.sum()
    return frequencies


def encode_blocks(blocks: Sequence[np.ndarray], frequencies: np.ndarray) -> list[bytes]:
    """Encode each block of symbols as its final lane states followed by its stream of 32-bit words."""
    # Pad short blocks with an extra symbol of probability 1, which leaves the state unchanged when encoded.
    freqs = np.append(frequencies, _TOTAL_FREQUENCY).astype(np.uint64)
    cum_freqs = np.append(np.cumsum(frequencies) - frequencies, 0).astype(np.uint64)
    n_steps = -(-max(map(len, blocks)) // LANES)
    symbols = np.full((len(blocks), n_steps * LANES), len(frequencies), np.int32)
    for row, block in zip(symbols, blocks):
        row[: len(block)] = block
    symbols = symbols.reshape(len(blocks), n_steps, LANES)

    states = np.full((len(blocks), LANES), _STATE_LOWER_BOUND, np.uint64)
    words = np.empty(symbols.shape, "<u4")
    is_emitted = np.empty(symbols.shape, bool)
    for step in reversed(range(n_steps)):
        symbol = symbols[:, step].astype(np.intp)
        freq = freqs[symbol]
        overflows = states >= freq << (
            _STATE_LOWER_BOUND_BITS + _WORD_BITS - SCALE_BITS
        )
        words[:, step], is_emitted[:, step] = states, overflows
        quotient, remainder = np.divmod(
            np.where(overflows, states >> _WORD_BITS, states), freq
        )
        states = (quotient << SCALE_BITS) + remainder + cum_freqs[symbol]
    return [
        block_states.astype("<u8").tobytes() + block_words[emit_mask].tobytes()
        for block_states, block_words, emit_mask in zip(states, words, is_emitted)
    ]


def decode_blocks(
    blocks: Sequence[bytes], lengths: Sequence[int], frequencies: np.ndarray
) -> list[np.ndarray]:
    """Decode any subset of the blocks from ``encode_blocks``, given each block's symbol count in ``lengths``."""
    freqs = frequencies.astype(np.int64)
    cum_freqs = np.cumsum(freqs) - freqs
    slot_to_symbol = np.repeat(
        np.arange(len(freqs), dtype=np.min_scalar_type(len(freqs))), freqs
    )
    states = np.stack([np.frombuffer(block, "<i8", LANES) for block in blocks])
    streams = [np.frombuffer(block, "<u4", offset=8 * LANES) for block in blocks]
    last_read = np.cumsum([-1, *map(len, streams[:-1])])[:, None]
    words = np.concatenate([*streams, np.zeros(1, "<u4")])

    symbols = np.empty((len(blocks), -(-max(lengths) // LANES), LANES), "<u4")
    for step in range(symbols.shape[1]):
        slot = states & (_TOTAL_FREQUENCY - 1)
        symbols[:, step] = symbol = slot_to_symbol[slot].astype(np.intp)
        states = freqs[symbol] * (states >> SCALE_BITS) + slot - cum_freqs[symbol]
        underflows = states < _STATE_LOWER_BOUND
        read_offsets = last_read + underflows.cumsum(axis=1)
        # Past the end of a short block, the lanes decode garbage. Those symbols are truncated before returning.
        states = np.where(
            underflows,
            (states << _WORD_BITS) | words.take(read_offsets, mode="clip"),
            states,
        )
        last_read = read_offsets[:, -1:]
    return [block.ravel()[:length] for block, length in zip(symbols, lengths)]
