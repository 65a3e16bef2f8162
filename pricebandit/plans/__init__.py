"""End-to-end jobs: training, retraining, recommendation, merging and resuming."""
