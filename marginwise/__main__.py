"""CLI entry point for ``python -m marginwise`` and spark-submit."""

import sys

from marginwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
