"""Models that are fitted on one dataset, serialized as small JSON documents and applied to another."""
