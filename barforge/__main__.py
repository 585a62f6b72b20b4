"""CLI entry point for ``python -m barforge`` and ``spark-submit barforge/__main__.py``."""

import sys

from barforge.cli import main

sys.exit(main())
