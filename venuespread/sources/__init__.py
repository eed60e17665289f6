"""Readers and writers: captured tables, the snapshot topic, the history log and the recent set."""
