"""The entry point for ``python -m weekfeat`` and ``spark-submit``."""

import sys

from weekfeat.cli import main

if __name__ == "__main__":
    sys.exit(main())
