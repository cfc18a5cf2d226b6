"""CLI entry point: run ``python -m shelfscope``, or pass this file to ``spark-submit``."""

import sys

from shelfscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
