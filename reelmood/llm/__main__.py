"""Run a corpus command with ``python -m reelmood.llm`` or ``spark-submit``."""

import sys

from reelmood.llm.commands import main

if __name__ == "__main__":
    sys.exit(main())
