"""Predictive models trained on order and clickstream data."""
