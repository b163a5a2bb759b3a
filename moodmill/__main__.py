"""Run a job with ``python -m moodmill``, or pass this file to ``spark-submit``."""

from moodmill.cli import main

if __name__ == "__main__":
    main()
