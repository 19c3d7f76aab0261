"""Training, tuning, persistence and scoring for the tree classifiers."""
