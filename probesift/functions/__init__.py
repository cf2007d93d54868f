"""Column expressions shared by operators: hashing, casts, names, importance lists."""
