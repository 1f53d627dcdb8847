"""Entry point for ``python -m tarebook`` and ``spark-submit``."""

import sys

from tarebook.cli import main

sys.exit(main())
