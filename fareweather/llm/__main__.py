"""Apply one corpus operator to the tables of a folder, and store the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from fareweather.llm import queries
from fareweather.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="fareweather.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
