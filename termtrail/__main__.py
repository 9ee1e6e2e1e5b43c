"""Entry point for ``python -m termtrail`` and for ``spark-submit``."""

import sys

from termtrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
