"""Readers and writers: event tables, delivered CSV lines, tar.gz exports, landings and the
result store."""
