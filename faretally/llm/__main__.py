"""Entry point for ``python -m faretally.llm`` and ``spark-submit``."""

from faretally.llm.cli import main

if __name__ == "__main__":
    main()
