"""Models trained on all trips, for all fleets at once.

Spark aggregates the trips into statistical moments or a grid of bounded size. Only these summaries
are processed on a single node, so skew from a fleet with most of the trips is not a bottleneck.
"""
