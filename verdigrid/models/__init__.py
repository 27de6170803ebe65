"""Models trained on the cluster: tree ensembles, sequence networks and zone clustering."""
