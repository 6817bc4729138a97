"""``python -m hostlens <command> <input> <output> ...``: run one report command."""

import sys

from hostlens.plans.command import main

if __name__ == "__main__":
    sys.exit(main())
