"""The nearest-neighbour graph of hotspots, used as a proxy for the road network."""
