"""An exact Jaccard self-join on word shingles, with PartEnum signatures."""
