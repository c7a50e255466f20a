"""CLI entry point for `python -m tiffinhouse` and spark-submit."""

from tiffinhouse.cli import main

if __name__ == "__main__":
    main()
