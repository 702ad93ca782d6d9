"""Command-line entry point for running a single corpus query."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tacholab.llm import queries
from tacholab.runtime.session import start_session
from tacholab.sources.outputs import publish_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, publish its full result and print the output path."""
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = ArgumentParser(
        "tacholab.llm", description="Run one corpus operator on a folder of tables."
    )
    parser.add_argument("query", choices=sorted(queries_by_name))
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with the documents, labels and pages tables",
    )
    parser.add_argument(
        "--output", required=True, help="the folder under which the result is published"
    )
    args = parser.parse_args(argv)
    result_df = queries_by_name[args.query](
        start_session(f"tacholab {args.query}"), args.data_dir
    )
    print(publish_table(result_df, args.output, args.query).path(args.query))


if __name__ == "__main__":
    main()
