"""Run a corpus query from the command line: ``python -m riskloom.llm <query> <folder> [options]``."""

from riskloom.cli import main

main(modules=["llm.queries"])
