"""Corpus CLI entry point for ``python -m matchframe.llm`` and ``spark-submit``."""

from matchframe.llm.cli import main

if __name__ == "__main__":
    main()
