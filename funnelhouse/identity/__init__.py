"""Identity resolution: linking records and browsers that belong to the same person."""
