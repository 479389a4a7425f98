"""Entry point for ``python -m wattmill`` and ``spark-submit``."""

import sys

from wattmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
