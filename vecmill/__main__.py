"""Entry point for running a full refresh with ``python -m vecmill``."""

from vecmill.cli import main

if __name__ == "__main__":
    main()
