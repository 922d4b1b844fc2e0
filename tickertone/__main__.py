"""Entry point for ``python -m tickertone`` and for ``spark-submit``."""

from tickertone.cli import main

if __name__ == "__main__":
    main()
