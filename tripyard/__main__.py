"""Entry point for `spark-submit` and `python -m tripyard`."""

from tripyard.cli.main import main

if __name__ == "__main__":
    main()
