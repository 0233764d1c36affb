"""Predictive models trained on the stored events."""
