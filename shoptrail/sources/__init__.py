"""Input tables and streams, and their declared schemas."""
