"""DataFrame transforms: cleaning, profit reports, retention and messages."""
