"""CLI entry point. Run ``python -m kerbwatch``, or pass this file to ``spark-submit``."""

from kerbwatch.cli import main

if __name__ == "__main__":
    main()
