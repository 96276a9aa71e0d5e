"""CLI entry point for ``python -m repocensus`` and ``spark-submit``."""

from repocensus.cli import main

if __name__ == "__main__":
    main()
