"""CLI entry point for ``python -m kerbscope``."""

from kerbscope.cli import main

if __name__ == "__main__":
    main()
