"""Text preprocessing for language model training: cleaning, deduplicating, mixing and encoding a corpus.

Nothing else in the library depends on this package. Every operator reads only its documented input
columns, so extra columns may have any name. Empty input produces an empty result.
"""
