"""Command-line entry point for the corpus jobs."""

from gatehouse.cli import main
from gatehouse.llm.jobs import JOBS

if __name__ == "__main__":
    main(available={job.__name__: job for job in JOBS})
