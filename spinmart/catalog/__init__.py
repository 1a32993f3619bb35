"""Entity resolution for the song catalog."""
