"""Scoring models and baselines fitted to trade data rather than hard-coded."""
