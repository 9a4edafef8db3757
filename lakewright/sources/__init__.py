"""Readers and writers: broker messages, snapshots, the raw lake and audit tables."""
