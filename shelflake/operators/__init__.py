"""Generic distributed operators with no retail-specific logic."""
