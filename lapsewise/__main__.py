"""CLI entry point for ``python -m lapsewise``."""

import sys

from lapsewise.cli import main

if __name__ == "__main__":
    sys.exit(main())
