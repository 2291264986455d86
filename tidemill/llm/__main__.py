"""CLI for the corpus queries: `python -m tidemill.llm NAME --input ... --output ...`."""

import argparse
import inspect
from collections.abc import Sequence

from tidemill.llm import queries
from tidemill.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith(("_", "load_"))
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query on a folder of tables and write the result as Parquet to `<output>/<NAME>`."""
    parser = argparse.ArgumentParser(
        prog="tidemill.llm", description="Run a corpus query."
    )
    subparsers = parser.add_subparsers(required=True, dest="name", metavar="NAME")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.splitlines()[0])
        subparser.add_argument("--input", required=True, help="the folder of tables")
        subparser.add_argument(
            "--output", required=True, help="the folder under which it writes"
        )
    args = parser.parse_args(argv)
    result = QUERIES[args.name](build_session(), args.input)
    result.write.parquet(f"{args.output}/{args.name}", mode="overwrite")


if __name__ == "__main__":
    main()
