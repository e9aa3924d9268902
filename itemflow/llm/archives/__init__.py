"""Web archive support: the legacy ARC format, WARC, and ARC-to-WARC conversion."""
