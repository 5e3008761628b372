"""Text corpus preparation for language model training: extraction, filtering, deduplication and mixing.

Operators read only their documented columns and ignore any others, regardless of name. Null text is treated as
empty, text is never truncated on read, and empty input produces empty output. Each operator's docstring describes
how it handles null ids, ties and duplicate rows.
"""
