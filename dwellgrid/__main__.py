"""Entry point for ``python -m dwellgrid`` and for ``spark-submit``."""

from dwellgrid.cli import main

if __name__ == "__main__":
    main()
