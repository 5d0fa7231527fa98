"""Command-line interface: ``python -m enrollsync.llm <job> <input_dir> [options]``."""

from enrollsync.cli import main
from enrollsync.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
