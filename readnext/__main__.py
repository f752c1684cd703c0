"""Entry point for ``python -m readnext`` and for ``spark-submit``."""

from readnext.cli import main

if __name__ == "__main__":
    main()
