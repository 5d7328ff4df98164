"""Entry point for ``python -m coursegauge`` and for ``spark-submit``."""

from coursegauge.cli import main

main()
