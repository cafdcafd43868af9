"""Entry point for ``python -m cohortmill`` and for spark-submit."""

from cohortmill.cli import main

if __name__ == "__main__":
    main()
