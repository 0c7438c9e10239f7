"""Donor giving profiles, percentile ranks and segmentation into six personas."""
