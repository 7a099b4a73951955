"""Readers and writers: table folders, the log topic, text folders, JDBC."""
