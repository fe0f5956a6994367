"""Entry point for `python -m tillscope` and spark-submit."""

import sys

from tillscope.cli import main

sys.exit(main())
