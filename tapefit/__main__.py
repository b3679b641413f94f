"""Entry point for `python -m tapefit` and `spark-submit`."""

from tapefit.cli import main

if __name__ == "__main__":
    main()
