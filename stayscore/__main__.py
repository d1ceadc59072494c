"""Entry point for ``python -m stayscore`` and ``spark-submit stayscore/__main__.py``."""

import sys

from stayscore.cli import main

if __name__ == "__main__":
    sys.exit(main())
