"""Declared input schemas, table readers and writers, and the shared work folder."""
