"""Entry point for ``python -m stancelens`` and ``spark-submit``."""

from stancelens.cli import main

if __name__ == "__main__":
    main()
