"""Table operators: keys, dimensions and facts of the star schema."""
