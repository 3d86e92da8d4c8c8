"""Query patterns that keep tasks balanced under heavy key skew."""
