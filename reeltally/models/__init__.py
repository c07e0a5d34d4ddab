"""Models for rating prediction, personalized recommendations, segmentation and imputation of missing attributes."""
