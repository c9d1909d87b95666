"""Occupancy model: room encoding, feature assembly, gradient-boosted trees, evaluation."""
