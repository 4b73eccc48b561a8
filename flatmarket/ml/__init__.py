"""Location clustering and tree models: preprocessing, training, tuning, persistence and scoring."""
