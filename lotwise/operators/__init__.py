"""Analysis operators: DataFrame transformations that do not modify stored tables."""
