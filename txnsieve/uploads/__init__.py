"""Set-based processing of a table of uploaded files, each with its own schema."""
