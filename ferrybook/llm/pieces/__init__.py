"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies."""
