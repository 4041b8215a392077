"""CLI entry point for ``python -m faretally`` and ``spark-submit``."""

from faretally.cli import run

if __name__ == "__main__":
    run()
