"""Sketch-based approximations for queries whose exact result would require shuffling every claim."""
