"""Entry point for ``python -m curbtime``."""

from curbtime.cli import main

main()
