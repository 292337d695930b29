"""Jobs: one function per report, taking a session and the tables folder."""
