"""Jobs: each function takes a session and a data folder, reads the tables it needs
and returns its result DataFrame.  Reference SQL constants beside a job state the
same result in plain SQL over the same tables; the tests compare the two."""
