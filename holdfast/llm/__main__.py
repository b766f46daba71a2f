"""Run a corpus job from the command line: `python -m holdfast.llm <job> <data folder>`."""

from holdfast.cli import main
from holdfast.llm.jobs import JOBS

if __name__ == "__main__":
    main(available={job.__name__: job for job in JOBS})
