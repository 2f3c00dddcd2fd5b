"""Pure DataFrame-to-DataFrame steps; no operator reads or writes storage."""
