"""Entry point for ``python -m ordermesh`` and for ``spark-submit``."""

import sys

from ordermesh.cli import main

if __name__ == "__main__":
    sys.exit(main())
