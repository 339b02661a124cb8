"""Readers and writers for the tables and directories shared between jobs."""
