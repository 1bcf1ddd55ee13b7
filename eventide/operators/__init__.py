"""DataFrame operators: sessions, windows, summaries, validation, audits and counters."""
