"""CLI entry point. Run with ``python -m snapharbor`` or pass this file to ``spark-submit``."""

import sys

from snapharbor.cli import main

if __name__ == "__main__":
    sys.exit(main())
