"""Jobs for preparing text corpora: scans, classifiers, deduplication, search, mixing and sharding."""
