"""End-to-end jobs.  Each ``run_*`` function takes a session and the folder
holding the input tables, runs one job and returns its result DataFrame.
Jobs that must leave an output (result files, lookup tables, load scripts)
write it under the session's shared checkpoint folder and return the rows
read back from it."""
