"""DataFrame-to-DataFrame operators of the batch and real-time jobs."""
