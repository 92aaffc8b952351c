"""I/O for source extracts, CSV deliveries and published table sets."""
