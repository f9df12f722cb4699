"""Command-line interface: one subcommand per job, plus ones to run queries and inspect output."""
