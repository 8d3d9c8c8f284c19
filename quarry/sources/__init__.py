"""Table and file readers, and report writers."""
