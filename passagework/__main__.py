"""Entry point for `python -m passagework` and for spark-submit."""

from passagework.cli import main

main()
