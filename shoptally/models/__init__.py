"""Models fitted to shopper behaviour."""
