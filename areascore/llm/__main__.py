"""``python -m areascore.llm JOB DATA_DIR``: run one corpus job, and show or save its result."""

import sys

from areascore.cli import run_command
from areascore.jobs import get_module_jobs
from areascore.llm import queries

if __name__ == "__main__":
    about = {
        "prog": "areascore.llm",
        "description": "Prepare a text corpus for training.",
    }
    sys.exit(run_command(get_module_jobs([queries]), None, **about))
