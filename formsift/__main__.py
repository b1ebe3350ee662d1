"""Entry point for `python -m formsift` and spark-submit."""

from formsift.cli import main

if __name__ == "__main__":
    main()
