"""Entry point for ``python -m citeloom``."""

from citeloom.cli import main

main()
