"""Readers and writers: inventory tables, CSV extracts and reports, the
violation store and the shared work folder."""
