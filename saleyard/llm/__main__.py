"""Run a corpus job: ``python -m saleyard.llm JOB DATA_DIR [options]``."""

from saleyard.cli import main
from saleyard.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
