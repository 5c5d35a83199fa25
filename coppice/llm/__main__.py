"""Run a query by name, e.g. ``python -m coppice.llm token-counts DATA_DIR``."""

from collections.abc import Sequence

from coppice import cli
from coppice.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(argv, cli.discover_jobs([queries]))


if __name__ == "__main__":
    main()
