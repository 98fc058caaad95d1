"""Entry point for `python -m itemflow` and for `spark-submit`."""

from itemflow.cli import main

main()
