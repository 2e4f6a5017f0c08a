"""``python -m loglens <job> ...``: see ``loglens.cli``."""

import sys

from loglens.cli import main

main(sys.argv[1:])
