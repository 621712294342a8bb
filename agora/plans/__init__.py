"""End-to-end jobs.  Each job takes a session and the folder holding the
delivered tables (``speeches``, ``stop_words``, ``parties``) and returns a
DataFrame; jobs with output folders also take the folder to write to."""
