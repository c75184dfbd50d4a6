"""Model preparation, training, calibration and explanation on MLlib."""
