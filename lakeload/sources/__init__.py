"""Sources: the landing-zone tables, staged-file discovery and the per-format readers."""
