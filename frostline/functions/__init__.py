"""Column-level building blocks: JSON field typing, codecs, time text, geometry."""
