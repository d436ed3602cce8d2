"""Entry point for ``python -m trialsift`` and ``spark-submit``."""

from trialsift.cli import main

if __name__ == "__main__":
    main()
