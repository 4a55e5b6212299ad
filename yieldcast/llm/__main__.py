"""Run a text job from the command line: ``python -m yieldcast.llm JOB INPUT_DIR``."""

from yieldcast import catalog, cli
from yieldcast.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=catalog.discover_jobs(jobs))
