"""CLI entry point. Run ``python -m strayflow``, or pass this file to ``spark-submit``."""

import sys

from strayflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
