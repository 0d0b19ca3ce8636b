"""Group spelling variants of a word under their most frequent form."""
