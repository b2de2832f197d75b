"""Text preprocessing for language-model training: extraction, filtering, deduplication and packing.

This subpackage depends on the library's shared helpers; nothing else in the library depends on it.
"""
