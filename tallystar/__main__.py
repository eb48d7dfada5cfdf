"""Entry point for ``python -m tallystar`` and ``spark-submit``."""

import sys

from tallystar.cli import main

sys.exit(main())
