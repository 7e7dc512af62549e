"""Models fitted to station records: trends, gap filling, network error and classifiers."""
