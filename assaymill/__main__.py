"""Entry point for ``python -m assaymill`` and ``spark-submit``."""

import sys

from assaymill.cli import main

if __name__ == "__main__":
    sys.exit(main())
