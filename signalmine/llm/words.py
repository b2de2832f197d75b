"""Word normalization for case- and punctuation-insensitive matching."""

import string

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))

# Table for ``bytes.translate``: lowercases ASCII letters, keeps digits and non-ASCII bytes, and
# replaces everything else with spaces.
WORD_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
