"""Run one report command: ``spark-submit report.py <command> <input> <output> ...``."""

import sys

from hostlens.plans.command import main

if __name__ == "__main__":
    sys.exit(main())
