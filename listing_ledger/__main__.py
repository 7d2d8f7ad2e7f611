"""Entry point for ``python -m listing_ledger`` and ``spark-submit``."""

import sys

from listing_ledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
