"""Entry point for ``python -m hailstone.llm`` and ``spark-submit``."""

from hailstone.llm.cli import main

if __name__ == "__main__":
    main()
