"""Readers that parse API responses, archived records, landing files and payloads into typed rows."""
