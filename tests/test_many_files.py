"""Test that the CLI handles more input files than the process's file descriptor limit."""

import subprocess
import sys
from pathlib import Path

import stayreel
from tests.support import write


def test_many_small_files_do_not_exhaust_file_descriptors(tmp_path):
    # Synthetic data: every photo has a unique owner, so each task writes to all shuffle partitions.
    for file_no in range(2_000):
        lines = (
            f"1\towner{file_no}_{line_no}\t\t2020-1-1 0:0:0\tp\t1"
            for line_no in range(30)
        )
        write(tmp_path / "photos" / f"{file_no}.txt", *lines)
    places_path = write(
        tmp_path / "places.txt", "p\t1\t0\t0\tLima, Peru\t7\t/Peru/Lima"
    )

    command = [
        "sh",
        "-c",
        'ulimit -n 1024 && exec "$@"',
        "sh",
        sys.executable,
        "-m",
        "stayreel",
        "country-visits",
    ]
    arguments = [
        "--photos",
        tmp_path / "photos",
        "--places",
        places_path,
        "--output",
        tmp_path / "out",
    ]
    subprocess.run(
        [*command, *arguments],
        cwd=Path(stayreel.__file__).parents[1],
        check=True,
        timeout=300,
    )
    assert (
        sum(
            len(part.read_text().splitlines())
            for part in (tmp_path / "out").glob("part-*")
        )
        == 60_000
    )
