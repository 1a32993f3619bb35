"""CLI entry point for `python -m spinmart` and `spark-submit`."""

import sys

from spinmart.cli import main

sys.exit(main())
