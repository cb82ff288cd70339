"""CLI entry point for the corpus operators."""

import sys

from assayer.llm.cli import main

sys.exit(main())
