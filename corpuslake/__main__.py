"""CLI entry point for ``python -m corpuslake`` and ``spark-submit``."""

import sys

from corpuslake.cli import main

if __name__ == "__main__":
    sys.exit(main())
