"""CLI entry point. Run ``python -m ferrybook --help``, or pass this file to ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from ferrybook import commands
from ferrybook.session import build_session

_ARGPARSE_OPTIONS_BY_TYPE = {
    str: {},
    int: {"type": int},
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per public function in ``ferrybook.commands`` and one option per parameter."""
    parser = argparse.ArgumentParser("ferrybook", description=commands.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in vars(commands).items():
        if (
            inspect.isfunction(command)
            and command.__module__ == commands.__name__
            and not name.startswith("_")
        ):
            subparser = subparsers.add_parser(
                name.replace("_", "-"),
                help=command.__doc__,
                description=command.__doc__,
            )
            subparser.set_defaults(command=command)
            for parameter in list(inspect.signature(command).parameters.values())[1:]:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **_ARGPARSE_OPTIONS_BY_TYPE[parameter.annotation],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ferrybook").setLevel(logging.INFO)
    options.pop("command")(build_session(), **options)


if __name__ == "__main__":
    main()
