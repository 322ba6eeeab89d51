"""CLI entry point for `python -m keytally` and `spark-submit keytally/__main__.py`."""

import sys

from keytally.cli import main

if __name__ == "__main__":
    sys.exit(main())
