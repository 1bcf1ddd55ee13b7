"""Complete batch and streaming jobs, and the reference SQL that states their results."""
