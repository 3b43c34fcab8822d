"""CLI entry point for ``python -m tallyloom.llm list`` and ``python -m tallyloom.llm run JOB --source FOLDER``."""

import sys

from tallyloom.cli import main
from tallyloom.llm.jobs import JOB_GROUPS

if __name__ == "__main__":
    sys.exit(main(groups=JOB_GROUPS))
