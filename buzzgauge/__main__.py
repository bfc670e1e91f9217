"""Entry point for `python -m buzzgauge` and `spark-submit`."""

from buzzgauge.cli import main

if __name__ == "__main__":
    main()
