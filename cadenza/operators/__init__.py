"""The catalogue analyses, as functions from DataFrames to DataFrames."""
