"""Command-line interface. See ``python -m tidemill --help``."""

from tidemill.cli.run import main

__all__ = ["main"]
