"""CLI entry point, e.g. ``python -m hazeline --help``."""

from hazeline.cli import main

if __name__ == "__main__":
    main()
