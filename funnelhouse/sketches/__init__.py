"""Approximate metrics from mergeable, bounded-size sketches, which avoid shuffling every visitor ID."""
