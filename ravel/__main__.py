"""Run ``python -m ravel``; see :mod:`ravel.cli`."""

from ravel.cli import main

main()
