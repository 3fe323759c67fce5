"""Jobs that parse raw HTML pages into rows."""
