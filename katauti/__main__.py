"""Entry point for ``python -m katauti`` and ``spark-submit``."""

import sys

from katauti.cli import main

if __name__ == "__main__":
    sys.exit(main())
