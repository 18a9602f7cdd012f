"""CLI entry point for ``python -m docklens`` and ``spark-submit``."""

from docklens.cli import main

if __name__ == "__main__":
    main()
