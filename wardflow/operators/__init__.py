"""Table operators: `DataFrame -> DataFrame` building blocks that tolerate heavily skewed keys."""
