"""Command-line interface for the corpus jobs: ``python -m cohortmill.llm JOB SOURCE OUTPUT [options]``."""

from cohortmill.cli import main
from cohortmill.llm import jobs

JOBS = {name: getattr(jobs, name) for name in jobs.__all__}

if __name__ == "__main__":
    main(jobs=JOBS)
