"""Entry point for ``python -m reeltally`` and for spark-submit."""

from reeltally.cli import main

if __name__ == "__main__":
    main()
