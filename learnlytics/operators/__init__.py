"""DataFrame-to-DataFrame transformations of the warehouse and the real-time metrics."""
