"""CLI entry point for `python -m questlens` and spark-submit."""

from questlens.cli import main

if __name__ == "__main__":
    main()
