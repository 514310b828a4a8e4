"""Entry point for ``python -m spokeledger.llm`` and ``spark-submit``."""

from spokeledger.llm.cli import main

if __name__ == "__main__":
    main()
