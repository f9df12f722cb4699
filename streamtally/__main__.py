"""Entry point for `python -m streamtally` and for `spark-submit`."""

from streamtally.cli.commands import main

if __name__ == "__main__":
    main()
