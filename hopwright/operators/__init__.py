"""Graph operators. They take graphs and DataFrames and return DataFrames."""
