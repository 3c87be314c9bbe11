"""CLI entry point for `python -m shelflake` and `spark-submit`."""

from shelflake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
