"""The entry point for ``python -m strata`` and for spark-submit."""

from strata.cli import main

if __name__ == "__main__":
    main()
