"""Run one corpus job: ``python -m loanrisk.llm JOB INPUT_FOLDER [options]``."""

from loanrisk.cli import main
from loanrisk.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
