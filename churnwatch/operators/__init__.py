"""DataFrame operators: records, encoding, histograms and PSI, curves, registry, requests."""
