"""Named jobs. Each takes a session and the folder holding the stored tables
and returns its result as a lazy DataFrame; nothing is collected."""
