"""Readers and writers: input tables, lake layers, archives and raw histories."""
