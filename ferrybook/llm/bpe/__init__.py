"""Byte-level BPE encoding and decoding, using a finite-state transducer to look up frequent corpus words."""
