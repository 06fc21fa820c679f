"""Run a job from the command line or through spark-submit."""

from fareloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
