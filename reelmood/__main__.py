"""CLI entry point for ``python -m reelmood`` and ``spark-submit reelmood/__main__.py``."""

import sys

from reelmood.cli import main

sys.exit(main())
