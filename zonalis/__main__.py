"""CLI entry point for ``python -m zonalis`` and ``spark-submit zonalis/__main__.py``."""

from zonalis.cli import main

if __name__ == "__main__":
    main()
