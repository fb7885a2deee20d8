"""Run a job from the command line: `python -m shopwright --help`."""

import sys

from shopwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
