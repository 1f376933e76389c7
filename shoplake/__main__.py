"""CLI entry point for `python -m shoplake` and spark-submit."""

import sys

from shoplake.cli import main

sys.exit(main())
