"""Entry point for ``python -m hailstone`` and ``spark-submit``."""

from hailstone.cli import main

if __name__ == "__main__":
    main()
