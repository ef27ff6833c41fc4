"""Models trained on the archive: anomaly scores, suggested detection calls and run failure risk."""
