"""Entry point for ``python -m logloom``; this file can also be passed to ``spark-submit``."""

import sys

from logloom.cli import main

sys.exit(main())
