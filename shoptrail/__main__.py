"""CLI entry point for ``python -m shoptrail`` and ``spark-submit shoptrail/__main__.py``."""

from shoptrail.cli import main

if __name__ == "__main__":
    main()
