"""DataFrame-to-DataFrame operators for each layer and the analytics on Gold."""
