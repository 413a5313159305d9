"""Readers and writers: landing drops, lake folders, dimension files, the warehouse."""
