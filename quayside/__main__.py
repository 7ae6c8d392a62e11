"""CLI entry point for `python -m quayside` and `spark-submit`."""

import sys

from quayside.cli import main

if __name__ == "__main__":
    sys.exit(main())
