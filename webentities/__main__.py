"""CLI entry point. Run ``python -m webentities`` or pass this file to spark-submit."""

from webentities.cli import main

if __name__ == "__main__":
    main()
