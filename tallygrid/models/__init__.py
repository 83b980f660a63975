"""Models trained on the shop's data. Evaluation rows are always excluded from training."""
