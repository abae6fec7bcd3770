"""Entry point for ``python -m cinelake`` and ``spark-submit``."""

from cinelake.cli import main

if __name__ == "__main__":
    main()
