"""Statistical analyses: confidence intervals, bias corrections, sketches and models."""
