"""Static range coding (rANS) of token ids with one frequency table for a whole corpus.

A block is coded by LANES interleaved coders, token i by coder i % LANES, each with a 64-bit state that sheds 32-bit
words into one shared stream. At every checkpoint all states and the place in the stream are recorded, so the parts
between checkpoints, like the blocks, can be decoded independently; here numpy decodes all parts of a block at once.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

LANES = 512
#: Steps of all lanes between two checkpoints.
STEPS = 256
SCALE = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(SCALE)


class Coder:
    """Coder for ids 0 to len(counts) - 1 that occur counts times; ids that never occur can't be coded."""

    def __init__(self, counts: np.ndarray) -> None:
        total, present = max(1, int(counts.sum())), counts > 0
        shares = np.where(present, np.maximum(1, counts * ((1 << SCALE) - int(present.sum())) // total), 0)
        if len(shares):
            shares[np.argmax(shares)] += (1 << SCALE) - int(shares.sum())
        self.shares = shares.astype(np.uint64)
        self.below = np.concatenate([[0], np.cumsum(shares)[:-1]]).astype(np.uint64)
        self.symbols = np.repeat(np.arange(len(shares), dtype=np.uint32), shares)

    def encode(self, ids: np.ndarray) -> dict:
        """A block: n_tokens, crc32 of the ids, states and stream_places at each checkpoint, and the stream."""
        steps = -(-len(ids) // LANES)
        padded = np.full(steps * LANES, np.argmax(self.shares), np.uint32)
        padded[: len(ids)] = ids
        rows = padded.reshape(steps, LANES)
        state, shed, states, places, size = np.full(LANES, _LOW), [], [], [], 0
        for step in range(steps - 1, -1, -1):
            share = self.shares[rows[step]]
            full = state >= share << np.uint64(63 - SCALE)
            words = state[full].astype(np.uint32)
            shed.append(words)
            size += len(words)
            state = np.where(full, state >> _WORD, state)
            whole = state // share
            state = (whole << _BITS) + (state - whole * share) + self.below[rows[step]]
            if step % STEPS == 0:
                states.append(state)
                places.append(size)
        stream = np.concatenate(shed[::-1]) if shed else np.zeros(0, np.uint32)
        return {
            "n_tokens": len(ids),
            "crc32": crc32(ids.astype("<u4").tobytes()),
            "states": np.array(states[::-1], "<u8").tobytes(),
            "stream_places": [size - place for place in places[::-1]],
            "stream": stream.astype("<u4").tobytes(),
        }

    def decode(self, block: dict) -> np.ndarray:
        """The ids of a block; raises ValueError if they don't match its checksum."""
        state = np.frombuffer(block["states"], "<u8").reshape(-1, LANES).copy()
        stream = np.append(np.frombuffer(block["stream"], "<u4"), np.uint32(0)).astype(np.uint64)
        place = np.array(block["stream_places"], np.int64).reshape(-1, 1) - 1
        out = np.empty((len(state), STEPS, LANES), np.uint32)
        for step in range(min(STEPS, -(-block["n_tokens"] // LANES))):
            slot = state & np.uint64((1 << SCALE) - 1)
            out[:, step] = symbol = self.symbols[slot]
            state = self.shares[symbol] * (state >> _BITS) + slot - self.below[symbol]
            low = state < _LOW
            at = place + np.cumsum(low, axis=1)
            state = np.where(low, (state << _WORD) | stream[np.minimum(at, len(stream) - 1)], state)
            place = at[:, -1:]
        ids = out.reshape(-1)[: block["n_tokens"]]
        if crc32(ids.astype("<u4").tobytes()) != block["crc32"]:
            raise ValueError("damaged block: the checksum of its tokens doesn't match")
        return ids
