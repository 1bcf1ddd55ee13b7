"""Column expressions for point times, JSON lines and pane labels."""
