"""Storage for intermediate results and persistent job state."""
