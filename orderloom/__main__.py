"""Entry point of ``python -m orderloom`` and of ``spark-submit orderloom/__main__.py``."""

from orderloom.cli import main

if __name__ == "__main__":
    main()
