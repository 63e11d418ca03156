"""DataFrame-to-DataFrame operators for keyed, order-sensitive event analytics."""
