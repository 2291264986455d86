"""CLI entry point for `python -m tidemill` and `spark-submit`."""

import sys

from tidemill.cli import main

sys.exit(main())
