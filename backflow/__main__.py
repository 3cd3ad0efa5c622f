"""``python -m backflow``: see :mod:`backflow.cli`."""

from backflow.cli import main

if __name__ == "__main__":
    main()
