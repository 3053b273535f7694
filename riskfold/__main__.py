"""Entry point for ``python -m riskfold``."""

from riskfold.cli import main

main()
