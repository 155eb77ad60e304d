"""The star schema and the jobs that build, load, validate and publish it."""
