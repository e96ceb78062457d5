"""CLI entry point for ``python -m logfold`` and ``spark-submit``."""

import sys

from logfold.cli import main

sys.exit(main())
