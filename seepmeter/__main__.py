"""CLI entry point for ``python -m seepmeter`` and ``spark-submit``."""

from seepmeter.cli import main

if __name__ == "__main__":
    main()
