"""CLI entry point for ``python -m areascore`` and ``spark-submit``."""

import sys

from areascore.cli import main

if __name__ == "__main__":
    sys.exit(main())
