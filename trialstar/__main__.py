"""Entry point for ``python -m trialstar`` and ``spark-submit``."""

import sys

from trialstar.cli import main

if __name__ == "__main__":
    sys.exit(main())
