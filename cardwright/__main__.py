"""Entry point for ``python -m cardwright`` and ``spark-submit``."""

import sys

from cardwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
