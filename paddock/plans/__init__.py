"""Jobs: loading batches, deriving presentation tables and reports."""
