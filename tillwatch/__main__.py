"""Entry point for ``python -m tillwatch``."""

from tillwatch.cli import main

if __name__ == "__main__":
    main()
