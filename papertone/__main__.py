"""Entry point for `python -m papertone` and for `spark-submit`."""

from papertone.cli import main

if __name__ == "__main__":
    main()
