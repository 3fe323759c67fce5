"""Table definitions and storage I/O."""
