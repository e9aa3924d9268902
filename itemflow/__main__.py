"""Entry point for ``python -m itemflow`` and ``spark-submit``."""

from itemflow.cli import main

if __name__ == "__main__":
    main()
