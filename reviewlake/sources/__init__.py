"""Readers, the run workspace and the versioned table store."""
