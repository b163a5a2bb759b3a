"""Text corpus preparation for language model training.

Covers filtering, deduplication, mixing, tokenization and archiving. Requires ``tokenizers``,
``xxhash`` and ``zstandard`` in addition to the core dependencies. Nothing else in the library
depends on this package.
"""
