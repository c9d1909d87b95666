"""DataFrame operators of the pipeline: readings, alignment, labels, profiles, ranks, splits."""
