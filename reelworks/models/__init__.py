"""Models trained on viewing, review and payment data."""
