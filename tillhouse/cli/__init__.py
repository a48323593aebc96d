"""Command-line interface. Each invocation runs one job to completion, so any scheduler can check its exit code."""

import logging
from collections.abc import Sequence

from tillhouse.cli.arguments import build_parser
from tillhouse.session import build_session
from tillhouse.sources.scratch import remove_process_folders, get_scratch_root


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in a new Spark session, clean up its intermediate results, and return its exit code."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session(f"tillhouse {arguments.command_name}")
    logging.getLogger(__name__).info(
        "Intermediate results go to %s", get_scratch_root(spark)
    )
    try:
        return arguments.command(spark, arguments)
    finally:
        remove_process_folders(spark)
