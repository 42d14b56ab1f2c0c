"""Cluster runtime utilities: reliable checkpoints and size-checked collects and broadcasts."""
