"""Export the cell tables as dated dumps, and discover, validate and reload those dumps."""
