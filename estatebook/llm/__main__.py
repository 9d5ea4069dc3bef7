"""CLI entry point: ``python -m estatebook.llm <job> <source> [--output ...]``."""

from estatebook.cli import main
from estatebook.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
