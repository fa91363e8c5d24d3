"""Jobs: each builds one table or report from DataFrames, plus a runner that
reads the extracts from a folder and returns the result DataFrame."""
