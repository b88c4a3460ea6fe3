"""CLI entry point for ``python -m topicloom`` and ``spark-submit topicloom/__main__.py``."""

from topicloom.cli import main

main()
