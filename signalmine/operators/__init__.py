"""DataFrame-to-DataFrame operators, from raw report rows to scored triples."""
