"""Early window results, emitted before the window closes."""
