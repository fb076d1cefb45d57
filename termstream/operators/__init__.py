"""DataFrame operators.  Each takes and returns DataFrames and works in batch; the ones
without sorts or windows also work on streaming DataFrames."""
