"""Entry point for ``python -m tripmart`` and ``spark-submit``."""

import sys

from tripmart.cli import main

sys.exit(main())
