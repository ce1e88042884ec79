"""Entry point for `python -m hopwright` and `spark-submit`."""

from hopwright.cli import main

main()
