"""Command-line interface that exposes each job as a command and its parameters as options."""
