"""Persistent stores that incoming data is loaded or merged into."""
