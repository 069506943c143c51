"""Standalone script that reads sorted (owner, country, epoch seconds) lines and prints visit durations in days."""

import sys
from itertools import groupby

SECONDS_PER_DAY = 86_400


def iter_visit_durations(observations):
    """Yield each visit's country and duration in seconds from one owner's sorted (country, epoch seconds) pairs."""
    country, start_ts = next(observations)
    latest_ts = start_ts
    for next_country, latest_ts in observations:
        if next_country != country:
            yield country, latest_ts - start_ts
            country, start_ts = next_country, latest_ts
    yield country, latest_ts - start_ts


def main():
    rows = (line.split(b"\t") for line in sys.stdin.buffer)
    for owner, owner_rows in groupby(rows, key=lambda row: row[0]):
        for country, seconds in iter_visit_durations(
            (row[1], int(row[2])) for row in owner_rows
        ):
            sys.stdout.buffer.write(
                b"%b\t%b\t%r\n" % (owner, country, seconds / SECONDS_PER_DAY)
            )


if __name__ == "__main__":
    main()
