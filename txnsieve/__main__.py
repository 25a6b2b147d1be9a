"""Run a job with ``python -m txnsieve``, or by passing this file to ``spark-submit``."""

import sys

from txnsieve.cli import main

sys.exit(main())
