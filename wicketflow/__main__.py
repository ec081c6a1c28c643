"""CLI entry point for ``python -m wicketflow`` and ``spark-submit``."""

from wicketflow.cli import main

if __name__ == "__main__":
    main()
