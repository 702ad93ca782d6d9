"""Entry point for `python -m tacholab` and `spark-submit`."""

from tacholab.cli import main

if __name__ == "__main__":
    main()
