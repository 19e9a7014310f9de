"""CLI entry point: run `python -m shelftick`, or pass this file to spark-submit."""

import sys

from shelftick.cli import main

if __name__ == "__main__":
    sys.exit(main())
