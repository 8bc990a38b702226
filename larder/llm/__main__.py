"""Command-line entry point for the corpus jobs: ``python -m larder.llm JOB``."""

import sys

from larder.cli import get_module_jobs, main
from larder.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=get_module_jobs(jobs)))
