"""Entry point for ``python -m saleyard`` and ``spark-submit``."""

from saleyard.cli import main

if __name__ == "__main__":
    main()
