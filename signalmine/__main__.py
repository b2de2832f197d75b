"""Entry point for ``python -m signalmine`` and spark-submit."""

from signalmine.cli import main

if __name__ == "__main__":
    main()
