"""Models fitted to a corpus or to its keyword counts."""
