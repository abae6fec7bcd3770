"""Models trained on ratings and text."""
