"""Run a corpus job from the command line."""

import sys

from basinrank.cli import main
from basinrank.llm.queries import JOBS

if __name__ == "__main__":
    sys.exit(
        main(
            offered={job.__name__: job for job in JOBS},
            purpose="Prepare a text corpus for training.",
        )
    )
