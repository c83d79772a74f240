"""Entry point for ``python -m salecast.llm`` and spark-submit."""

import sys

from salecast.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
