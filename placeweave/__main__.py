"""CLI entry point. Run ``python -m placeweave``, or submit this file to a cluster."""

import sys

from placeweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
