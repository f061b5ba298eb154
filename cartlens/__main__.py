"""Entry point for ``python -m cartlens`` and ``spark-submit``."""

import sys

from cartlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
