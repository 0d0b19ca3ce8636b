"""Operators that prepare a text corpus for training a language model. The rest of the library doesn't use them."""
