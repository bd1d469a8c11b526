"""CLI entry point for `python -m venuescout` and `spark-submit venuescout/__main__.py`."""

import sys

from venuescout.cli import main

sys.exit(main())
