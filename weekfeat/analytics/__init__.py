"""Engagement reports and mergeable sketches over prints, taps and payments."""
