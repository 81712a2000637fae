"""Entry point for `python -m claimstrata` and `spark-submit`."""

import sys

from claimstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
