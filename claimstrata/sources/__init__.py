"""Reading and writing: schema declarations, CSV feeds, stored tables and shared scratch space."""
