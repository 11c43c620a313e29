"""Entry point for ``python -m shoptally`` and spark-submit."""

from shoptally.cli import main

if __name__ == "__main__":
    main()
