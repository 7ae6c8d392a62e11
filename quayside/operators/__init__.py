"""Table operators shared by the warehouses. None shuffles all rows of a hot key to one task."""
