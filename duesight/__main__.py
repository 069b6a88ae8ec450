"""Entry point for ``python -m duesight`` and ``spark-submit``."""

from duesight.cli import main

if __name__ == "__main__":
    main()
