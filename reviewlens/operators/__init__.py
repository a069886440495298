"""Table-level building blocks: preparation, relational helpers, windows, text."""
