"""Jobs: operators wired to the landed tables and to storage, one function per job."""
