"""Approximate aggregations using mergeable sketches and sampling, for when exact results are too expensive."""
