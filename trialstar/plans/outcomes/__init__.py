"""Completion and abandonment analysis: summary metrics, the six-factor report and the dashboard."""
