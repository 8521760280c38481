"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. Operators that add columns overwrite any with the same name.
"""
