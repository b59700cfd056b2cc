"""Inputs and outputs: raw logs, the topic feed, and partitioned warehouse tables."""
