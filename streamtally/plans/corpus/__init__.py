"""Word-level queries over a stored text corpus."""
