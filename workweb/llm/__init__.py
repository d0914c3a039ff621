"""Preparing text corpora: cleaning, de-duplication, scanning, search and tokens."""
