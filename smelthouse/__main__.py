"""Entry point for `spark-submit` and `python -m smelthouse`."""

from smelthouse.cli import main

if __name__ == "__main__":
    main()
