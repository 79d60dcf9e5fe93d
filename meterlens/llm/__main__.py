"""Run a corpus operator on the tables in a data set directory."""

import argparse
from collections.abc import Sequence

from meterlens.cli import add_function_commands, run_command
from meterlens.llm import reports


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="meterlens.llm", description=__doc__)
    add_function_commands(
        parser.add_subparsers(required=True, metavar="NAME"), [reports]
    )
    run_command(parser, argv)


if __name__ == "__main__":
    main()
