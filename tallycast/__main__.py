"""Entry point for ``python -m tallycast`` and for ``spark-submit``."""

from tallycast.cli import main

if __name__ == "__main__":
    main()
