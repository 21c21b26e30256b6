"""Command-line interface with one subcommand per job.

Exit codes: 0 for success, 1 for a potentially retryable failure, 2 for a usage error, and 3 for a
failed data quality check that blocks publishing.
"""

import argparse
import logging
from collections.abc import Sequence

from corpuslake.cli import options
from corpuslake.cli.commands import COMMANDS
from corpuslake.errors import BreachError
from corpuslake.session import build_session

log = logging.getLogger(__name__)

EXIT_FAILURE = 1
EXIT_CHECK_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("corpuslake").setLevel(logging.INFO)
    try:
        spark = build_session(
            f"corpuslake {args.command}", args.master, dict(args.conf)
        )
        COMMANDS[args.command].handler(spark, args)
    except BreachError as exc:
        log.error("%s", exc)
        return EXIT_CHECK_FAILED
    except Exception:
        log.exception("%s failed", args.command)
        return EXIT_FAILURE
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="corpuslake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        help_text = command.handler.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for flag, kwargs in (command.options | options.SESSION_OPTIONS).items():
            subparser.add_argument(flag, **kwargs)
    return parser
