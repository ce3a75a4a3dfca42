"""Entry point for ``python -m matchframe`` and ``spark-submit``."""

from matchframe.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
