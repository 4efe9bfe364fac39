"""Entry point for ``python -m reportlake``."""

import sys

from reportlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
