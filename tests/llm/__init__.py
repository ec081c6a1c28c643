"""Tests for the corpus operators. All text, including insults and spam, is synthetic."""
