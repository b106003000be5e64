"""``python -m carryover``: the command line."""

import sys

from .cli import main

main(sys.argv[1:])
