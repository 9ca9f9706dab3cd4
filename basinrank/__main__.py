"""Entry point for ``python -m basinrank`` and for ``spark-submit``."""

import sys

from basinrank.cli import main

if __name__ == "__main__":
    sys.exit(main())
