"""Example Python functions for the four operators in ``stayreel.operators.user_code``."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from datetime import timedelta

from stayreel.operators.user_code import Aggregate, Record

_NAME_AND_YEAR = re.compile(r"(.*) \(([0-9]{4})\)", re.DOTALL)
_MAX_ALBUM_DURATION = timedelta(days=1)


def split_title(movie: Record) -> tuple[str, int]:
    """Parse a title such as ``Name (1999)`` into name and year. Raise ``ValueError`` for any other format."""
    match = _NAME_AND_YEAR.fullmatch((movie["title"] or "").strip(" "))
    if match is None:
        raise ValueError("the title doesn't end in a year")
    return match[1].strip(" "), int(match[2])


def list_tags(photo: Record) -> Iterator[tuple[int, str]]:
    """Return a photo's tags with their 1-based positions."""
    return enumerate(filter(None, (photo["tags"] or "").split(" ")), start=1)


def cut_albums(moments: Iterator[Record]) -> Iterator[tuple]:
    """Sessionize an owner's sorted (``taken_at``, ``photos``) records into albums that each span less than a day.

    Each album's start depends on the previous album's start, which a window function cannot express.
    """
    first = next(moments)
    album_no = 1
    start_time = first["taken_at"]
    end_time = first["taken_at"]
    photo_count = first["photos"]
    for record in moments:
        if record["taken_at"] - start_time >= _MAX_ALBUM_DURATION:
            yield album_no, start_time, end_time, photo_count
            album_no = album_no + 1
            start_time = record["taken_at"]
            photo_count = 0
        end_time = record["taken_at"]
        photo_count += record["photos"]
    yield album_no, start_time, end_time, photo_count


def _count_rating(counts: Counter, row: Record) -> Counter:
    counts[row["rating"]] += 1
    return counts


def _summarize_rating_counts(counts: Counter) -> tuple[int, float, float]:
    mean = math.fsum(rating * n for rating, n in counts.items()) / counts.total()
    return (
        counts.total(),
        mean,
        max(counts, key=lambda rating: (counts[rating], rating)),
    )


# Count, mean and mode of the ratings. Ties for the mode resolve to the higher rating.
RATING_SUMMARY = Aggregate(
    start=Counter(),
    add=_count_rating,
    merge=lambda left, right: left + right,
    finish=_summarize_rating_counts,
    columns="n bigint, avg_rating double, modal_rating double",
)
