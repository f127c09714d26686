"""Run a built-in query: ``python -m lapsewise.llm QUERY --data FOLDER --output FOLDER``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from lapsewise.llm import queries
from lapsewise.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="lapsewise.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query_fn in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query_fn).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(name, help=query_fn.__doc__)
            subparser.add_argument(
                "--data", required=True, help="folder of the input tables"
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.set_defaults(query=query_fn)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
