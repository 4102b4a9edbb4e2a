"""Entry point for ``python -m wardmetrics`` and ``spark-submit``."""

import sys

from wardmetrics.cli import main

if __name__ == "__main__":
    sys.exit(main())
