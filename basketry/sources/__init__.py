"""Readers for delivered tables and the stored (loaded) tables."""

from basketry.sources.raw import read_delivered, read_lookup
