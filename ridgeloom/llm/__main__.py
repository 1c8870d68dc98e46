"""Entry point for the corpus commands: `python -m ridgeloom.llm`."""

from ridgeloom.cli import main
from ridgeloom.llm.cli import COMMANDS

if __name__ == "__main__":
    main(offered=COMMANDS)
