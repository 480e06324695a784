"""Structured Streaming versions of the labelling jobs (see ``headwise.streaming.labelling``)."""
