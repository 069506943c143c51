"""Standalone stdin/stdout script like ``visit_lengths.py``, except that each visit ends at its own last photo."""

import sys
from itertools import groupby

SECONDS_PER_DAY = 86_400


def main():
    rows = (line.split(b"\t") for line in sys.stdin.buffer)
    for (owner, country), visit_rows in groupby(rows, key=lambda row: row[:2]):
        timestamps = (int(row[2]) for row in visit_rows)
        start_ts = next(timestamps)
        sys.stdout.buffer.write(
            b"%b\t%b\t%r\n"
            % (
                owner,
                country,
                (max(timestamps, default=start_ts) - start_ts) / SECONDS_PER_DAY,
            )
        )


if __name__ == "__main__":
    main()
