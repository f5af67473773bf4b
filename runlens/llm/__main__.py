"""Run a corpus job from the command line: ``python -m runlens.llm JOB SOURCE [OUTPUT]``."""

import sys

from runlens.cli import main
from runlens.llm import queries

JOBS = {name: getattr(queries, name) for name in queries.__all__}

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
