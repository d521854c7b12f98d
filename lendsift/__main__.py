"""Entry point for ``python -m lendsift`` and spark-submit."""

from lendsift.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
