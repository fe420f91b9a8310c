"""CLI entry point for `python -m brandloom` and spark-submit."""

import sys

from brandloom.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
