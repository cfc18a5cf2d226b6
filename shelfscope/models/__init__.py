"""Models trained on the corpus that can be saved and applied to new books."""
