"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length ID encoding with random access.

IDs are replaced by their frequency rank, and each rank is split into bytes. Level 0 holds the lowest byte of every
rank, level 1 the second byte of those that have one, and so on. A continuation bitmap per level flags the ranks with
more bytes, and the number of set bits before an entry is its position in the next level. A directory of cumulative
counts provides that number in constant time.

The binary format consists of these little-endian sections, each padded to a multiple of 8 bytes:

    header      magic number, number of distinct IDs, and the lengths of the four levels, as uint64
    ids         ordered by rank, as uint32
    per level   chunks, as uint8; followed, unless the next level is empty, by:
                bitmap, least significant bit first, as uint64 in whole blocks of 512 bits
                directory, the number of set bits before each block, as uint32
"""

from __future__ import annotations

import numpy as np

_MAGIC = int.from_bytes(b"DACIDS01", "little")
_MAX_LEVELS = 4
_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


def encode(ids: np.ndarray) -> bytes:
    """Encode a sequence of token IDs as directly addressable codes."""
    counts = np.bincount(ids)
    ids_by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_by_id = np.zeros(len(counts), np.uint32)
    rank_by_id[ids_by_rank] = np.arange(len(ids_by_rank))

    sections, lengths, remaining = [ids_by_rank.astype("<u4")], [], rank_by_id[ids]
    while len(remaining):
        lengths.append(len(remaining))
        sections.append(remaining.astype(np.uint8))
        has_next_byte = remaining > 0xFF
        remaining = remaining[has_next_byte] >> 8
        if len(remaining):
            bitmap = np.packbits(
                np.pad(has_next_byte, (0, -len(has_next_byte) % _BLOCK_BITS)),
                bitorder="little",
            ).view("<u8")
            popcounts = (
                np.bitwise_count(bitmap).reshape(-1, _WORDS_PER_BLOCK).sum(axis=1)
            )
            sections += [bitmap, (popcounts.cumsum() - popcounts).astype("<u4")]
    header = np.array(
        [_MAGIC, len(ids_by_rank), *lengths, *[0] * (_MAX_LEVELS - len(lengths))], "<u8"
    )
    return b"".join(
        section.tobytes() + bytes(-section.nbytes % 8)
        for section in [header, *sections]
    )


class DirectlyAddressableCodes:
    """A zero-copy view of an encoded buffer. Decoding is lazy, so a memory-mapped file is read only where accessed."""

    def __init__(self, buffer: bytes | memoryview):
        self._buffer, self._read = buffer, 0
        magic, num_distinct, *lengths = self._section("<u8", 2 + _MAX_LEVELS).tolist()
        if magic != _MAGIC:
            raise ValueError("these bytes aren't a directly addressable code")
        self._length, self._ids = lengths[0], self._section("<u4", num_distinct)
        self._chunks = []
        self._bitmaps = []
        self._directories = []
        for length, next_length in zip(lengths, [*lengths[1:], 0]):
            self._chunks.append(self._section("u1", length))
            if not next_length:
                break
            num_blocks = -(-length // _BLOCK_BITS)
            self._bitmaps.append(self._section("<u8", num_blocks * _WORDS_PER_BLOCK))
            self._directories.append(self._section("<u4", num_blocks))

    def __len__(self) -> int:
        return self._length

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the IDs at the given zero-based positions. Each reads one chunk and one bitmap block per level."""
        positions = np.asarray(positions, np.uint64)
        ranks = self._chunks[0][positions].astype(np.uint32)
        pending_idx = np.arange(len(positions))
        for level, bitmap in enumerate(self._bitmaps):
            has_next_byte = (bitmap[positions // 64] >> positions % 64) & 1 == 1
            pending_idx = pending_idx[has_next_byte]
            positions = self._marks_before(level, positions[has_next_byte])
            ranks[pending_idx] |= self._chunks[level + 1][positions].astype(
                np.uint32
            ) << 8 * (level + 1)
        return self._ids[ranks]

    def all(self) -> np.ndarray:
        """Decode all IDs in order. Sequential decoding does not need the directories."""
        ranks = self._chunks[-1].astype(np.uint32)
        for chunks, bitmap in reversed(list(zip(self._chunks, self._bitmaps))):
            high_bits = ranks << 8
            ranks = chunks.astype(np.uint32)
            ranks[
                np.flatnonzero(
                    np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool)
                )
            ] |= high_bits
        return self._ids.take(ranks)

    def _marks_before(self, level: int, positions: np.ndarray) -> np.ndarray:
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        bits_in_word = (
            (bit_offset.astype(np.int64)[:, None] - 64 * np.arange(_WORDS_PER_BLOCK))
            .clip(0, 64)
            .astype(np.uint64)
        )
        # In NumPy, shifting by 64 bits yields 0, so the mask for a full word wraps around to all ones.
        preceding_bits = self._bitmaps[level].reshape(-1, _WORDS_PER_BLOCK)[block] & (
            (np.uint64(1) << bits_in_word) - 1
        )
        return self._directories[level][block] + np.bitwise_count(preceding_bits).sum(
            axis=1, dtype=np.uint64
        )

    def _section(self, dtype: str, count: int) -> np.ndarray:
        section = np.frombuffer(self._buffer, dtype, count, self._read)
        self._read += section.nbytes + -section.nbytes % 8
        return section
