"""Entry point for ``python -m spokeledger`` and ``spark-submit``."""

from spokeledger.cli import main

if __name__ == "__main__":
    main()
