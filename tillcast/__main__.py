"""CLI entry point: run ``python -m tillcast --help``, or pass this file to ``spark-submit``."""

from tillcast.cli import main

if __name__ == "__main__":
    main()
