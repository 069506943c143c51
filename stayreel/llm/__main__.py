"""Command-line interface: ``python -m stayreel.llm <query> --data <folder> --output <folder>``."""

import argparse
import inspect

from stayreel.llm import queries
from stayreel.session import build_session
from stayreel.sources.sinks import write_table


def main() -> None:
    """Run a query on a dataset directory and write the result as Parquet."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    registry = {
        name: query
        for name, query in functions
        if query.__module__ == queries.__name__ and name[0] != "_"
    }
    parser = argparse.ArgumentParser(prog="stayreel.llm", description=main.__doc__)
    parser.add_argument("query", choices=registry)
    parser.add_argument("--data", required=True, help="the dataset folder")
    parser.add_argument(
        "--output",
        required=True,
        help="the folder to write; an earlier output there is replaced",
    )
    options = parser.parse_args()
    write_table(registry[options.query](build_session(), options.data), options.output)


if __name__ == "__main__":
    main()
