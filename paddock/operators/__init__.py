"""DataFrame-to-DataFrame transforms over current feed tables."""
