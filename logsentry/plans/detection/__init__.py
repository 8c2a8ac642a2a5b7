"""Jobs that label events, raise alerts, and train and evaluate the models."""
