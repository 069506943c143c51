"""Find all approximate matches of sufficiently long pattern substrings, using a q-gram filter and seed-and-extend.

If m characters of a pattern occur with at most k edits, at least m + 1 - q (k + 1) of their q-grams occur intact
(Jokinen and Ukkonen, 1991), and they lie on k + 1 adjacent diagonals. Only diagonal bands with that many shared q-grams
therefore need to be aligned (Rasmussen, Stoye and Myers, 2006), and no match is lost. Within those bands, each seed
(a run of matching characters) is extended in both directions, one edit at a time (Ukkonen, 1985).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np

from stayreel.llm.batches import offsets, slice_by_weight, expand_spans

Q = 8

# Sentinel that no alignment can cross, so multiple texts can be concatenated and searched together.
BARRIER = np.uint32(0xFFFFFFFF)
_PATTERN_END = np.uint32(0xFFFFFFFE)

_STRETCH_CHARS = 2**17
_MOST_HITS_AT_ONCE = 2**21
_MAX_CELLS_PER_BATCH = 2**19
_BUCKETS_PER_GRAM = 8

# Odd multipliers: three for the doubling steps from one character to eight, and one for the final mixing step.
_HASH_MULTIPLIERS = tuple(
    map(np.uint32, (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F))
)

# An edit must gain more than this many characters, so a match doesn't spend its edit budget on surrounding text.
_EDIT_PENALTY = 4

# text[start:end] matches the pattern substring that begins at offset. A higher score is a better match.
MATCH_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in ("pattern", "offset", "length", "start", "end", "edits", "score")
    ]
)


class QGramIndex:
    """Index of patterns of at least ``Q`` code points, matched in full or by substrings of ``min_match_chars`` or more.

    A match has a budget of ``error_rate`` edits per character, reduced for short matches so that at least one q-gram
    stays intact. Edits don't count towards ``min_match_chars``, since they could pad a substring that is too short.
    """

    def __init__(
        self,
        patterns: Sequence[np.ndarray],
        error_rate: float,
        min_match_chars: int | None = None,
    ):
        lengths = np.array([len(pattern) for pattern in patterns])
        self._codes = np.insert(
            np.concatenate(patterns), offsets(lengths), _PATTERN_END
        )
        self._starts = offsets(lengths + 1)[:-1] + 1
        self._lengths = lengths
        self._error_rate = error_rate
        self._least = min_match_chars or lengths.max()
        self.budgets = self._budget(lengths)

        # One half of any match has at most half of its edits, so a match longer than this contains a shorter match.
        min_full_budget_length = math.ceil(
            max(1 / (1 / Q - error_rate), self._least / (1 - error_rate))
        )
        max_length = int(min(2 * min_full_budget_length, lengths.max()))
        self._most_edits = int(self._budget(max_length))
        self._reach = 2 * max_length + self._most_edits
        substring_lengths = np.arange(self._least, max_length + 1)
        min_intact_qgrams = (
            substring_lengths
            + 1
            - Q
            * (
                np.minimum(
                    self._budget(substring_lengths), substring_lengths - self._least
                )
                + 1
            )
        )
        self._needed = np.minimum(
            lengths + 1 - Q * (self.budgets + 1),
            min_intact_qgrams.min(initial=max_length),
        )

        # Diagonals are binned and each band spans two adjacent bins, so any k + 1 adjacent diagonals share a band.
        self._step_bits = self._most_edits.bit_length()

        # A hit packs its diagonal (high bits) and chunk position (low bits). Each pattern has its own diagonal range.
        self._place_bits = (_STRETCH_CHARS + 4 * self._reach).bit_length()
        self._first_diagonals = offsets(lengths + (1 << self._place_bits))[:-1]

        qgram_counts = lengths - Q + 1
        self._bits = int(qgram_counts.sum() * _BUCKETS_PER_GRAM).bit_length()
        buckets = self._buckets(self._codes)[expand_spans(self._starts, qgram_counts)]
        diagonals = expand_spans(
            self._first_diagonals + (1 << self._place_bits), qgram_counts
        )
        self._hit_at_zero = diagonals[np.argsort(buckets)] << self._place_bits
        self._first_in = offsets(
            np.bincount(buckets, minlength=1 << self._bits)
        ).astype(np.int32)
        self._is_used = np.diff(self._first_in) > 0

    def search(self, codes: np.ndarray) -> np.ndarray:
        """Return the best match around each seed in a text, as ``MATCH_DTYPE`` records.

        Overlapping and duplicate matches are included. A long match with many edits is returned as overlapping pieces.
        """
        codes = np.concatenate([[BARRIER], codes, [BARRIER]])
        chunk_starts = range(0, len(codes), _STRETCH_CHARS)
        match_batches = [
            matches
            for start in chunk_starts
            for matches in self._search(codes, start, _STRETCH_CHARS)
        ]
        matches = np.concatenate([np.empty(0, MATCH_DTYPE), *match_batches])
        matches["start"] -= 1
        matches["end"] -= 1
        return matches

    def _budget(self, lengths: np.ndarray | int) -> np.ndarray:
        return np.minimum(np.int64(self._error_rate * lengths), lengths // Q - 1)

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return the hash bucket of each q-gram. Collisions only add false positives, which alignment rejects."""
        for level, multiplier in enumerate(_HASH_MULTIPLIERS[:-1]):
            codes = codes[: -(1 << level)] * multiplier + codes[1 << level :]
        return codes * _HASH_MULTIPLIERS[-1] >> (32 - self._bits)

    def _search(
        self, codes: np.ndarray, start: int, length: int
    ) -> Iterator[np.ndarray]:
        """Yield the matches for seeds that start in a chunk, halving the chunk if it has too many hits for memory."""
        window_start = max(start - self._reach, 0)
        buckets = self._buckets(codes[window_start : start + length + self._reach])
        places = np.flatnonzero(self._is_used.take(buckets))
        bucket_starts = self._first_in.take(buckets[places])
        hit_counts = self._first_in.take(buckets[places] + 1) - bucket_starts
        if hit_counts.sum() > _MOST_HITS_AT_ONCE and length > self._reach:
            for half_start in (start, start + length // 2):
                yield from self._search(codes, half_start, length // 2)
            return

        stride = 1 << self._place_bits
        hits = self._hit_at_zero.take(
            expand_spans(bucket_starts, hit_counts)
        ) - np.repeat(places * (stride - 1), hit_counts)
        hits, band_counts = self._in_promising_bands(np.sort(hits))
        diagonals, places = hits >> self._place_bits, hits & (stride - 1)
        pattern_ids = self._first_diagonals.searchsorted(diagonals, "right") - 1
        pattern_pos = (
            self._starts[pattern_ids]
            + diagonals
            - self._first_diagonals[pattern_ids]
            - stride
            + places
        )
        places, spare = window_start + places, band_counts - self._needed[pattern_ids]

        is_run_start = self._codes.take(pattern_pos - 1) != codes.take(places - 1)
        seeds = np.flatnonzero(
            is_run_start & (spare >= 0) & (places >= start) & (places < start + length)
        )
        for batch in slice_by_weight(
            np.full(len(seeds), 2 * self._most_edits + 1), _MAX_CELLS_PER_BATCH
        ):
            yield from self._align(
                codes,
                *(
                    column[seeds[batch]]
                    for column in (pattern_ids, pattern_pos, places, spare)
                ),
            )

    def _in_promising_bands(self, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Filter sorted hits to bands that meet the q-gram lemma threshold, and return each hit's larger band count."""
        bins = hits >> (self._place_bits + self._step_bits)
        bin_starts = np.flatnonzero(np.diff(bins, prepend=-1) != 0)
        counts = np.diff(bin_starts, append=len(hits))
        is_adjacent = np.diff(bins[bin_starts]) == 1
        neighbour_counts = np.zeros_like(counts)
        neighbour_counts[:-1] = is_adjacent * counts[1:]
        np.maximum(
            neighbour_counts[1:], is_adjacent * counts[:-1], out=neighbour_counts[1:]
        )
        selected = np.flatnonzero(counts + neighbour_counts >= self._needed.min())
        return hits[expand_spans(bin_starts[selected], counts[selected])], np.repeat(
            counts[selected] + neighbour_counts[selected], counts[selected]
        )

    def _align(
        self,
        codes: np.ndarray,
        pattern_ids: np.ndarray,
        pattern_pos: np.ndarray,
        places: np.ndarray,
        spare: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the best match, if any, around each seed starting at ``pattern_pos`` and text position ``places``."""
        run_lengths = self._equal_chars(codes, pattern_pos, places, 1)
        pattern_ids, pattern_pos, places, spare, run_lengths = (
            column[run_lengths >= Q]
            for column in (pattern_ids, pattern_pos, places, spare, run_lengths)
        )
        pattern_left, text_left = self._extend(
            codes, pattern_pos - 1, places - 1, spare, -1
        )
        pattern_right, text_right = self._extend(
            codes, pattern_pos + run_lengths, places + run_lengths, spare, 1
        )

        pattern_lengths = self._lengths[pattern_ids]
        candidates = np.flatnonzero(
            pattern_left.max(axis=0) + run_lengths + pattern_right.max(axis=0)
            >= np.minimum(pattern_lengths, self._least)
        )
        left_edits, right_edits = np.divmod(
            np.arange(len(pattern_left) ** 2), len(pattern_left)
        )
        edits = (left_edits + right_edits)[:, None]
        for batch in slice_by_weight(
            np.full(len(candidates), len(edits)), _MAX_CELLS_PER_BATCH
        ):
            seeds = candidates[batch]
            lengths = (
                pattern_left[:, seeds][left_edits]
                + run_lengths[seeds]
                + pattern_right[:, seeds][right_edits]
            )
            is_match = (
                (lengths - edits >= self._least) | (lengths == pattern_lengths[seeds])
            ) & (edits <= self._budget(lengths))
            scores = is_match * (lengths - _EDIT_PENALTY * edits)
            matched = np.flatnonzero(is_match.any(axis=0))
            seeds = seeds[matched]
            best = scores.argmax(axis=0)[matched]
            offset = (
                pattern_pos[seeds]
                - pattern_left[left_edits[best], seeds]
                - self._starts[pattern_ids[seeds]]
            )
            start = places[seeds] - text_left[left_edits[best], seeds]
            end = (
                places[seeds]
                + run_lengths[seeds]
                + text_right[right_edits[best], seeds]
            )
            columns = [
                pattern_ids[seeds],
                offset,
                lengths[best, matched],
                start,
                end,
                edits[best, 0],
                scores[best, matched],
            ]
            yield np.rec.fromarrays(columns, MATCH_DTYPE)

    def _extend(
        self,
        codes: np.ndarray,
        pattern_pos: np.ndarray,
        places: np.ndarray,
        spare: np.ndarray,
        direction: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern and text lengths of the furthest extension in ``direction``, by edit count and seed.

        The q-gram lemma assumes ``Q`` characters per edit, and each character short of that requires another hit
        elsewhere. An extension therefore stops once its shortfall exceeds its band's surplus hits (``spare``), leaving
        its remaining entries at 0.
        """
        pattern_extents, text_extents = np.zeros(
            (2, self._most_edits + 1, len(pattern_pos)), np.int32
        )
        active, furthest = np.arange(len(pattern_pos)), np.zeros(
            (1, len(pattern_pos)), np.int64
        )
        for edits in range(1, self._most_edits + 1):
            prev_extent = pattern_extents[edits - 1, active]
            can_extend = (Q * (edits - 1) - prev_extent <= spare[active]) & (
                self._codes[pattern_pos + direction * prev_extent] != _PATTERN_END
            )
            active, pattern_pos, places, furthest = (
                column.compress(can_extend, -1)
                for column in (active, pattern_pos, places, furthest)
            )
            if not len(active):
                break

            # Apply one deletion, substitution or insertion. Diagonals blocked by a barrier are set to -1.
            shifts = np.arange(-edits, edits + 1)[:, None]
            is_reachable = furthest >= 0
            can_read = is_reachable & (
                codes.take(places + direction * (furthest + shifts[1:-1]), mode="clip")
                != BARRIER
            )
            after_edit = np.full((len(shifts), len(active)), -1)
            after_edit[:-2] = furthest + is_reachable
            np.maximum(after_edit[1:-1], furthest + can_read, out=after_edit[1:-1])
            np.maximum(
                after_edit[2:], np.where(can_read, furthest, -1), out=after_edit[2:]
            )

            next_pattern_pos = (pattern_pos + direction * after_edit) * (
                after_edit >= 0
            )
            next_places = places + direction * (after_edit + shifts)
            run_lengths = self._equal_chars(
                codes, next_pattern_pos.ravel(), next_places.ravel(), direction
            )
            furthest = after_edit + run_lengths.reshape(after_edit.shape)
            pattern_extents[edits, active] = furthest.max(axis=0)
            text_extents[edits, active] = (
                pattern_extents[edits, active] + furthest.argmax(axis=0) - edits
            )
        return pattern_extents, text_extents

    def _equal_chars(
        self,
        codes: np.ndarray,
        pattern_pos: np.ndarray,
        places: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Return the exact match length from each pattern and text position pair, forwards (1) or backwards (-1)."""
        run_lengths = (
            self._codes.take(pattern_pos) == codes.take(places, mode="clip")
        ).astype(np.int64)
        active = np.flatnonzero(run_lengths)
        num_compared = 1
        while len(active):
            width = max(1, min(3 * num_compared, _MAX_CELLS_PER_BATCH // len(active)))
            lookahead = (
                direction * np.arange(num_compared, num_compared + width)[:, None]
            )
            is_equal = self._codes.take(
                pattern_pos[active] + lookahead, mode="clip"
            ) == codes.take(places[active] + lookahead, mode="clip")
            all_equal = is_equal.all(axis=0)
            run_lengths[active] += np.where(all_equal, width, is_equal.argmin(axis=0))
            active = active[all_equal]
            num_compared = num_compared + width
        return run_lengths
