"""Entry point for ``python -m salecast`` and spark-submit."""

import sys

from salecast.cli import main

if __name__ == "__main__":
    sys.exit(main())
