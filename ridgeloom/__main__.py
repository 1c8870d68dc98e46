"""Entry point for `python -m ridgeloom` and spark-submit."""

from ridgeloom.cli import main

if __name__ == "__main__":
    main()
