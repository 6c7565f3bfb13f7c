"""Network history built from dumps, using event time (the dump date), never arrival time."""
