"""Models of fares, durations, tips and demand."""
