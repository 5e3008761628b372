"""Generic DataFrame operators with no brand-specific logic: joins, row numbering, graphs and similarity."""
